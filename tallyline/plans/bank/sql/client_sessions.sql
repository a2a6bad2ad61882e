-- Each client's transactions, cut into sessions at pauses of over 30 minutes.
WITH marked AS (
    SELECT *, transaction_time > INTERVAL 30 MINUTES + lag(transaction_time) OVER (
        PARTITION BY record_key ORDER BY transaction_time) AS opens
    FROM ${accepted_transactions}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY record_key ORDER BY transaction_time) AS session_no
    FROM marked
)
SELECT record_key, min(transaction_time) AS session_start, max(transaction_time) AS session_last,
    count(*) AS transaction_count, sum(amount) AS total_amount
FROM numbered
GROUP BY record_key, session_no
