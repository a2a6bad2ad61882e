-- The last published movie summaries followed by the valid sales.
SELECT coalesce(base.record_key, newer.movie_title) AS movie_title,
    coalesce(base.tickets_sold_total, 0) + coalesce(newer.tickets_sold_total, 0)
        AS tickets_sold_total,
    coalesce(base.seats_sold, []) || coalesce(newer.seats_sold, []) AS seats_sold
FROM ${current_movie_summaries} base
FULL JOIN ${movie_summaries} newer ON base.record_key = newer.movie_title
