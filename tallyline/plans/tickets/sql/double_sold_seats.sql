-- The seat labels that occur more than once for a title.
SELECT movie_title, seat, count(*) AS times_sold,
    count(DISTINCT (partition_no, record_offset)) AS event_count,
    min(partition_no) AS first_partition_no,
    first(record_offset ORDER BY partition_no, record_offset) AS first_offset
FROM ${seat_ledger}
WHERE seat IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
