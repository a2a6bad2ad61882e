-- The last record of each key of the ticket output log, unless it is a deletion.
SELECT record_key, partition_no, record_offset, record_value.movie_title,
    record_value.tickets_sold_total, coalesce(record_value.seats_sold, []) AS seats_sold
FROM ticket_summary_log
QUALIFY record_value IS NOT NULL AND row_number() OVER (
    PARTITION BY record_key ORDER BY partition_no DESC, record_offset DESC) = 1
