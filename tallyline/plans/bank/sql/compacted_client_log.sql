-- The last record of each key of the bank output log, unless it is a deletion.
SELECT record_key, partition_no, record_offset, record_time, record_value
FROM bank_summary_log
QUALIFY record_value IS NOT NULL AND row_number() OVER (
    PARTITION BY record_key ORDER BY partition_no DESC, record_offset DESC) = 1
