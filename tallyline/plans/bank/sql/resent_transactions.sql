-- Each key and value that was accepted more than once.
SELECT partition_no, record_offset, record_key, amount, count(*) OVER sendings AS times_sent,
    sum(amount) OVER sendings - amount AS excess_amount
FROM ${accepted_transactions}
WINDOW sendings AS (PARTITION BY record_key, record_value)
QUALIFY times_sent > 1 AND row_number() OVER (sendings ORDER BY partition_no, record_offset) = 1
