-- Client summaries over the archive followed by the live topic.
SELECT record_key, last(client_name ORDER BY live, partition_no, record_offset) AS client_name,
    sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time
FROM (
    SELECT false AS live, * FROM ${archived_transactions}
    UNION ALL BY NAME
    SELECT true AS live, * FROM ${accepted_transactions}
)
GROUP BY record_key
