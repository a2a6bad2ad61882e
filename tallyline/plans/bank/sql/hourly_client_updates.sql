-- The last update of each client in each hour of record time.
SELECT record_key, date_trunc('hour', record_time) AS interval_start, partition_no, record_offset,
    count(*) OVER same_hour AS merged_count, client_name,
    sum(amount) OVER so_far AS total_amount, count(*) OVER so_far AS transaction_count,
    max(transaction_time) OVER so_far AS latest_time
FROM ${accepted_transactions}
WINDOW so_far AS (PARTITION BY record_key ORDER BY partition_no, record_offset),
    same_hour AS (PARTITION BY record_key, date_trunc('hour', record_time))
QUALIFY row_number() OVER (same_hour ORDER BY partition_no DESC, record_offset DESC) = 1
