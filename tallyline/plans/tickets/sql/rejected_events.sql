-- The sell events that validation drops, with the reason.
SELECT partition_no, record_offset, record_key, movie_title, ticket_count, seats,
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN movie_title IS NULL OR ticket_count IS NULL OR seats IS NULL THEN 'missing_field'
        WHEN ticket_count <= 0 THEN 'count_not_positive'
        WHEN ticket_count <> len(seats) THEN 'count_mismatch'
    END AS reason
FROM (SELECT *, record_value.* FROM ticket_events)
WHERE reason IS NOT NULL
