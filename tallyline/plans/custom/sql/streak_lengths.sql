-- Streaks of debits per client and of group sales per movie, within partitions.
WITH hits AS (
    SELECT 'debit_streaks' AS fold_name, partition_no, record_key AS fold_key, record_offset,
        amount < 0 AS hit
    FROM ${accepted_transactions}
    UNION ALL
    SELECT 'group_sale_streaks', partition_no, movie_title, record_offset, ticket_count >= 3
    FROM ${valid_sales}
), numbered AS (
    SELECT *, count(*) FILTER (NOT hit) OVER (
        PARTITION BY fold_name, partition_no, fold_key ORDER BY record_offset) AS misses
    FROM hits
), streaks AS (
    SELECT fold_name, partition_no, fold_key, misses, count(*) AS records,
        count(*) FILTER (hit) AS streak
    FROM numbered
    GROUP BY ALL
)
SELECT fold_name, partition_no, fold_key, sum(records)::BIGINT AS record_count,
    coalesce(max(streak) FILTER (misses = 0), 0) AS opening_streak, max(streak) AS longest_streak,
    last(streak ORDER BY misses) AS current_streak
FROM streaks
GROUP BY ALL
