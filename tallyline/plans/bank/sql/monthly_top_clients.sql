-- The ten keys with the highest total in each month.
WITH totals AS (
    SELECT date_trunc('month', transaction_time)::DATE AS month_start, record_key,
        sum(amount) AS total_amount, count(*) AS transaction_count
    FROM ${archived_transactions}
    GROUP BY ALL
)
SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY total_amount DESC, record_key))::INTEGER
        AS rank_no,
    record_key, total_amount, transaction_count
FROM totals
QUALIFY rank_no <= 10
