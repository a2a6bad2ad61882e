-- The last published client summaries with the archive merged into them.
WITH newer AS (
    SELECT record_key, last(client_name ORDER BY partition_no, record_offset) AS client_name,
        sum(amount) AS total_amount, count(*) AS transaction_count,
        max(transaction_time) AS latest_time
    FROM ${archived_transactions}
    GROUP BY record_key
)
SELECT coalesce(b.record_key, n.record_key) AS record_key,
    CASE WHEN n.record_key IS NULL THEN b.client_name ELSE n.client_name END AS client_name,
    coalesce(b.total_amount, 0) + coalesce(n.total_amount, 0) AS total_amount,
    coalesce(b.transaction_count, 0) + coalesce(n.transaction_count, 0) AS transaction_count,
    greatest(b.latest_time, n.latest_time) AS latest_time,
    CASE
        WHEN b.record_key IS NULL THEN 'inserted'
        WHEN n.record_key IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM ${last_client_summaries} b FULL JOIN newer n ON b.record_key = n.record_key
