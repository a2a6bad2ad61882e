-- The bank rollup over the feed of user events.
SELECT user_id, last(event_type ORDER BY event_id, event_type NULLS FIRST) AS last_event_type,
    sum(value::VARCHAR::DECIMAL(38, 2)) AS total_amount, count(*) AS event_count,
    max(ts) AS latest_time
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND abs(value) < 1e15
GROUP BY user_id
