-- The well-formed bank records as typed columns, with or without a key.
SELECT partition_no, record_offset, record_key, record_time::DATE AS record_date, client_name,
    amount, transaction_time
FROM ${judged_records}
WHERE fault IS NULL
