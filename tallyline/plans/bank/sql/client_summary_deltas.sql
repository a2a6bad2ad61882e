-- What each published client summary changed since the key's previous one.
WITH readable AS (
    SELECT *, CASE WHEN status = 'summary'
        THEN struct_pack(client_name, total_amount, transaction_count, latest_time) END AS summary
    FROM ${published_client_summaries}
    WHERE status <> 'malformed'
), paired AS (
    SELECT *, lag(summary) OVER (
        PARTITION BY record_key ORDER BY partition_no, record_offset) AS earlier
    FROM readable
)
SELECT partition_no, record_offset, record_key,
    transaction_count - coalesce(earlier.transaction_count, 0) AS count_delta,
    total_amount - coalesce(earlier.total_amount, 0) AS amount_delta,
    CASE
        WHEN earlier IS NULL THEN 'first'
        WHEN summary IS NOT DISTINCT FROM earlier THEN 'repeat'
        WHEN count_delta <= 0 THEN 'count_not_rising'
        WHEN latest_time < earlier.latest_time THEN 'time_fell'
        ELSE 'advance'
    END AS change_kind
FROM paired
WHERE status = 'summary'
