-- Published movie summaries with a wrong title or total, or a list that did not just grow.
WITH records AS (
    SELECT DISTINCT *, coalesce(record_value.seats_sold, []) AS seats FROM ticket_summary_log
), paired AS (
    SELECT *, lag(seats, 1, []) OVER (
        PARTITION BY record_key ORDER BY partition_no, record_offset) AS earlier
    FROM records
)
SELECT partition_no, record_offset, record_key,
    record_value.movie_title IS DISTINCT FROM record_key AS wrong_title,
    record_value.tickets_sold_total IS DISTINCT FROM len(seats) AS wrong_total,
    seats[1:len(earlier)] IS DISTINCT FROM earlier AS not_appended
FROM paired
WHERE record_value IS NOT NULL AND (wrong_title OR wrong_total OR not_appended)
