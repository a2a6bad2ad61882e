-- How many sell events come in, and how many of them are valid.
SELECT count(*) AS input_events, count(*) - count(record_key) AS null_keys,
    count(*) - count(record_value) AS null_values, count(ticket_count) AS valid_events,
    coalesce(sum(ticket_count), 0)::BIGINT AS valid_tickets,
    count(*) - count(ticket_count) AS rejected_events
FROM ticket_events LEFT JOIN ${valid_sales} USING (partition_no, record_offset)
