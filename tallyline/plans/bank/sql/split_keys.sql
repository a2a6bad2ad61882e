-- The share of each partition in the keys that lie in several.
SELECT record_key, partition_no, count(*) AS transaction_count, sum(amount) AS total_amount,
    (count(*) OVER whole_key)::INTEGER AS partition_count,
    sum(sum(amount)) OVER whole_key AS key_total_amount
FROM ${accepted_transactions}
GROUP BY record_key, partition_no
WINDOW whole_key AS (PARTITION BY record_key)
QUALIFY partition_count > 1
