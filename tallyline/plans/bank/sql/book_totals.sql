-- The clients that are overdrawn, at zero and in credit, with the sums of their current summaries.
SELECT standing, count(total_amount) AS client_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 20)) AS total_amount,
       CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS transaction_count
FROM (VALUES ('overdrawn', -1), ('zero', 0), ('in_credit', 1)) AS standings (standing, side)
LEFT JOIN ${last_client_summaries} AS summaries ON sign(summaries.total_amount) = side
GROUP BY standing
