-- The ten best-selling titles of each week, with their previous rank and total to date.
WITH weekly AS (
    SELECT date_trunc('week', record_time)::DATE AS week_start, movie_title,
        sum(ticket_count)::BIGINT AS tickets
    FROM ${valid_sales}
    GROUP BY ALL
), ranked AS (
    SELECT *,
        (row_number() OVER (PARTITION BY week_start ORDER BY tickets DESC, movie_title))::INTEGER
            AS rank_no,
        (sum(tickets) OVER (PARTITION BY movie_title ORDER BY week_start))::BIGINT
            AS tickets_to_date
    FROM weekly
)
SELECT this.week_start, this.rank_no, this.movie_title, this.tickets,
    earlier.rank_no AS previous_rank, this.tickets_to_date
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.movie_title = this.movie_title AND earlier.week_start = this.week_start - 7
WHERE this.rank_no <= 10
