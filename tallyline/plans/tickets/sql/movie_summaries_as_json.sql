-- The records of the ticket output log as JSON text, without copies.
SELECT DISTINCT partition_no, record_offset,
    CASE WHEN record_value IS NOT NULL THEN json_object(
        'movieTitle', record_value.movie_title,
        'ticketsSoldTotal', record_value.tickets_sold_total,
        'seatsSold', coalesce(record_value.seats_sold, []))::VARCHAR
    END AS summary_json
FROM ticket_summary_log
