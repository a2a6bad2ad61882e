-- Transactions more than 20 median deviations above their client's median size.
WITH centres AS (
    SELECT record_key, list_sort(list(abs(amount))) AS sizes, (count(*) + 1) // 2 AS middle
    FROM ${archived_transactions}
    GROUP BY record_key
    HAVING count(*) >= 20
), spreads AS (
    SELECT record_key, sizes[middle] AS median_size,
        list_sort([abs(size - sizes[middle]) FOR size IN sizes])[middle] AS median_deviation
    FROM centres
)
SELECT partition_no, record_offset, record_key, amount, median_size, median_deviation
FROM ${archived_transactions} JOIN spreads USING (record_key)
WHERE median_deviation > 0 AND abs(amount) - median_size > 20 * median_deviation
