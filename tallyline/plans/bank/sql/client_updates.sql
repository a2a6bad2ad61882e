-- The client's summary after each accepted record.
SELECT partition_no, record_offset, record_key, client_name,
    sum(amount) OVER so_far AS total_amount, count(*) OVER so_far AS transaction_count,
    max(transaction_time) OVER so_far AS latest_time
FROM ${accepted_transactions}
WINDOW so_far AS (PARTITION BY record_key ORDER BY partition_no, record_offset)
