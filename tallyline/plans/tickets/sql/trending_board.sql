-- The three best-selling titles of each 24 hours, starting every six hours.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, record_time)
        - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ${valid_sales}
)
SELECT window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY sum(ticket_count) DESC, movie_title))::INTEGER AS rank_no,
    movie_title, sum(ticket_count)::BIGINT AS tickets
FROM windowed
GROUP BY window_start, movie_title
QUALIFY rank_no <= 3
