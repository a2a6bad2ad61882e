-- Each movie's seat list in pages of 1,000 seats.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_title ORDER BY partition_no, record_offset, seat_no) AS place
    FROM ${seat_ledger}
)
SELECT movie_title, (place - 1) // 1000 + 1 AS page_no, list(seat ORDER BY place) AS seats
FROM numbered
GROUP BY ALL
