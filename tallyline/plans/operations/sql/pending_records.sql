-- The records that each consumer group has yet to read in each partition.
WITH records AS (
    SELECT 'bank_records' AS topic_name, partition_no, record_offset, record_time FROM bank_records
    UNION ALL
    SELECT 'ticket_events', partition_no, record_offset, record_time FROM ticket_events
), positions AS (
    SELECT consumer_group, topic_name, partition_no,
        last(committed_offset ORDER BY commit_id) AS committed_offset
    FROM consumer_commits
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(record_offset >= committed_offset, true) AS pending
    FROM records
    JOIN (SELECT DISTINCT consumer_group, topic_name FROM consumer_commits) USING (topic_name)
    LEFT JOIN positions USING (consumer_group, topic_name, partition_no)
)
SELECT consumer_group, topic_name, partition_no, committed_offset,
    max(record_offset) + 1 AS end_offset, count(*) FILTER (pending) AS pending_records,
    min(record_time) FILTER (pending) AS oldest_pending_time
FROM compared
GROUP BY ALL
