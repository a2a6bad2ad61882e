-- The first malformed record of each partition, and what lies on either side of it.
WITH placed AS (
    SELECT *,
        min(record_offset) FILTER (record_key IS NOT NULL AND fault <> 'null_value')
            OVER (PARTITION BY partition_no) AS stop_offset,
        coalesce(record_offset >= stop_offset, false) AS blocked,
        record_key IS NOT NULL AND fault IS NULL AND NOT blocked AS folded
    FROM ${judged_records}
)
SELECT partition_no, stop_offset, count(*) FILTER (folded) AS folded_count,
    coalesce(sum(amount) FILTER (folded), 0) AS folded_amount,
    count(*) FILTER (blocked) AS blocked_count
FROM placed
GROUP BY partition_no, stop_offset
