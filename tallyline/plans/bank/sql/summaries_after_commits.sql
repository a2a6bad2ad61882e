-- Client summaries of the records at or after the committed positions.
WITH positions AS (
    SELECT partition_no, last(committed_offset ORDER BY commit_id) AS committed_offset
    FROM consumer_commits
    WHERE consumer_group = 'bank_rollup' AND topic_name = 'bank_records'
    GROUP BY partition_no
)
SELECT record_key, last(client_name ORDER BY partition_no, record_offset) AS client_name,
    sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time
FROM ${accepted_transactions} LEFT JOIN positions USING (partition_no)
WHERE committed_offset IS NULL OR record_offset >= committed_offset
GROUP BY record_key
