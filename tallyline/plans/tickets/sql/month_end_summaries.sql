-- Each movie's summary at the end of every month in which it sold.
WITH sales AS (
    SELECT *, date_trunc('month', record_time)::DATE AS sale_month FROM ${valid_sales}
), months AS (
    SELECT DISTINCT movie_title, sale_month AS month_start FROM sales
)
SELECT movie_title, month_start, sum(ticket_count)::BIGINT AS tickets_sold_total,
    flatten(list(seats ORDER BY partition_no, record_offset)) AS seats_sold
FROM months JOIN sales USING (movie_title)
WHERE sale_month <= month_start
GROUP BY ALL
