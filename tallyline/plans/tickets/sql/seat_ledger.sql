-- One row per sold seat.
SELECT partition_no, record_offset, generate_subscripts(seats, 1)::INTEGER AS seat_no, movie_title,
    unnest(seats) AS seat
FROM ${valid_sales}
