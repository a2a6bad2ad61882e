-- Totals per client and hour of transaction time, without the late records.
SELECT record_key, date_trunc('hour', transaction_time) AS window_start,
    sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time
FROM ${accepted_transactions}
WHERE record_time < date_trunc('hour', transaction_time) + INTERVAL 25 HOURS
GROUP BY ALL
