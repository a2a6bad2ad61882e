-- The lowest offset among a partition's records of each day or later.
WITH records AS (
    SELECT 'bank_records' AS topic_name, partition_no, record_offset, record_time FROM bank_records
    UNION ALL
    SELECT 'ticket_events', partition_no, record_offset, record_time FROM ticket_events
    UNION ALL
    SELECT 'ticket_frames', partition_no, record_offset, record_time FROM ticket_frames
)
SELECT DISTINCT topic_name, partition_no, record_time::DATE AS record_date,
    min(record_offset) OVER since AS replay_offset, count(*) OVER since AS records_since
FROM records
WINDOW since AS (PARTITION BY topic_name, partition_no ORDER BY record_time::DATE DESC)
