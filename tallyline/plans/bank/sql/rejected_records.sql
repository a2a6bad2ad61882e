-- The bank records that the rollup leaves out, with the reason.
SELECT partition_no, record_offset, record_key, record_value,
    CASE WHEN record_key IS NULL THEN 'null_key' ELSE fault END AS reason
FROM ${judged_records}
WHERE record_key IS NULL OR fault IS NOT NULL
