-- The sell events with a title and a positive count that equals their number of seats.
SELECT * FROM (SELECT partition_no, record_offset, record_time, record_value.* FROM ticket_events)
WHERE movie_title IS NOT NULL AND ticket_count > 0 AND ticket_count = len(seats)
