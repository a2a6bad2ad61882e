-- Client totals in which each key and value text counts once.
SELECT record_key, sum(amount) AS total_amount, count(*) AS transaction_count,
    max(transaction_time) AS latest_time
FROM (
    SELECT DISTINCT record_key, record_value, amount, transaction_time
    FROM ${accepted_transactions}
)
GROUP BY record_key
