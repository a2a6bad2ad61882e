-- Frames and bytes per month and writer schema.
WITH headers AS (
    SELECT *, ('0x' || substr(hex(record_value), 3, 8))::BIGINT AS schema_id
    FROM ticket_frames
    WHERE octet_length(record_value) >= 5 AND starts_with(hex(record_value), '00')
)
SELECT date_trunc('month', record_time)::DATE AS month_start, schema_id, subject_name, version_no,
    count(*) AS frame_count, sum(octet_length(record_value))::BIGINT AS total_bytes,
    max(record_time) AS last_seen
FROM headers LEFT JOIN writer_schemas USING (schema_id)
GROUP BY ALL
