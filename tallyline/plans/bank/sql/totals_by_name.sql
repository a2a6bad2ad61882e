-- Totals per client name inside the values.
SELECT client_name, sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time, count(DISTINCT record_key) AS key_count
FROM ${judged_records}
WHERE fault IS NULL AND client_name IS NOT NULL
GROUP BY client_name
