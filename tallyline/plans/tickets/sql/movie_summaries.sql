-- The ticket rollup: the total and all seats in arrival order per title.
SELECT movie_title, sum(ticket_count)::BIGINT AS tickets_sold_total,
    flatten(list(seats ORDER BY partition_no, record_offset)) AS seats_sold
FROM ${valid_sales}
GROUP BY movie_title
