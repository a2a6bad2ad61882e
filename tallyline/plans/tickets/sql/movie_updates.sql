-- The movie's running total after each valid sale.
SELECT partition_no, record_offset, movie_title, count(*) OVER so_far AS update_no,
    (sum(ticket_count) OVER so_far)::BIGINT AS tickets_sold_total, seats AS seats_added
FROM ${valid_sales}
WINDOW so_far AS (PARTITION BY movie_title ORDER BY partition_no, record_offset)
