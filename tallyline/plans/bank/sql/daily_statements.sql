-- Opening balance, credits, debits and closing balance per client and day.
WITH days AS (
    SELECT record_key, transaction_time::DATE AS statement_date, count(*) AS transaction_count,
        coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
        coalesce(sum(amount) FILTER (amount < 0), 0) AS debits
    FROM ${archived_transactions}
    GROUP BY ALL
)
SELECT record_key, statement_date, transaction_count,
    sum(credits + debits) OVER so_far - credits - debits AS opening_balance, credits, debits,
    sum(credits + debits) OVER so_far AS closing_balance
FROM days
WINDOW so_far AS (PARTITION BY record_key ORDER BY statement_date)
