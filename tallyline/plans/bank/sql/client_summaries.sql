-- The bank rollup: last name, total, count and latest time per key.
SELECT record_key, last(client_name ORDER BY partition_no, record_offset) AS client_name,
    sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time
FROM ${accepted_transactions}
GROUP BY record_key
