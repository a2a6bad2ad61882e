-- The sliding ten-minute windows in which a client made five or more debits.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, transaction_time)
        - to_minutes(unnest([0, 5])) AS window_start
    FROM ${accepted_transactions}
    WHERE amount < 0
)
SELECT record_key, window_start, count(*) AS debit_count, sum(amount) AS debit_amount
FROM windowed
GROUP BY ALL
HAVING count(*) >= 5
