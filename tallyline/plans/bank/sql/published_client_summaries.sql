-- The records of the bank output log, decoded and without copies.
-- Totals are put in quotes first, because DuckDB would read a JSON number as a double.
WITH parsed AS (
    SELECT DISTINCT partition_no, record_offset, record_key, record_value,
        CASE WHEN json_valid(record_value)
            THEN regexp_replace(record_value, '("totalAmount"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"')
        END AS body
    FROM bank_summary_log
), typed AS (
    SELECT *,
        try_cast(body ->> 'totalAmount' AS DECIMAL(38, 20)) AS total,
        try_cast(body ->> 'transactionCount' AS BIGINT) AS counted,
        try_cast(left(body ->> 'latestTransactionDateTime', 26) AS TIMESTAMP) AS latest,
        total IS NOT NULL AND counted IS NOT NULL AND latest IS NOT NULL AS whole
    FROM parsed
)
SELECT partition_no, record_offset, record_key,
    CASE WHEN record_value IS NULL THEN 'deleted' WHEN whole THEN 'summary' ELSE 'malformed' END
        AS status,
    CASE WHEN whole THEN body ->> 'clientName' END AS client_name,
    CASE WHEN whole THEN total END AS total_amount,
    CASE WHEN whole THEN counted END AS transaction_count,
    CASE WHEN whole THEN latest END AS latest_time
FROM typed
