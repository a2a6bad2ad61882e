-- Records, offsets and keys of each partition of the input topics.
WITH records AS (
    SELECT 'bank_records' AS topic_name, partition_no, record_offset, record_key FROM bank_records
    UNION ALL
    SELECT 'ticket_events', partition_no, record_offset, record_key FROM ticket_events
    UNION ALL
    SELECT 'ticket_frames', partition_no, record_offset, record_key FROM ticket_frames
), weighed AS (
    SELECT *,
        count(record_key) OVER (PARTITION BY topic_name, partition_no, record_key) AS key_count
    FROM records
)
SELECT topic_name, partition_no, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY topic_name) AS topic_share,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) - count(record_key) AS null_keys, count(DISTINCT record_key) AS distinct_keys,
    first(record_key ORDER BY key_count DESC, record_key) AS top_key,
    max(key_count) AS top_key_count
FROM weighed
GROUP BY topic_name, partition_no
