-- Transactions dated before an earlier one of their key and partition.
SELECT *, date_diff('microsecond', transaction_time, latest_before) AS behind_micros
FROM (
    SELECT partition_no, record_offset, record_key, transaction_time,
        max(transaction_time) OVER (
            PARTITION BY record_key, partition_no ORDER BY record_offset) AS latest_before
    FROM ${accepted_transactions}
)
WHERE transaction_time < latest_before
