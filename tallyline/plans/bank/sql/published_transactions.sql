-- Archived transactions as JSON records keyed by client name.
WITH spelled AS (
    SELECT DISTINCT *, replace(transaction_time::VARCHAR, ' ', 'T') AS time_text,
        regexp_replace(rtrim(amount::VARCHAR, '0'), '\.$', '.0') AS amount_text
    FROM bank_archive
    WHERE amount IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT partition_no, record_offset, client_name AS record_key,
    '{"clientName":' || coalesce(to_json(client_name)::VARCHAR, 'null') || ',"amount":'
        || amount_text || ',"transactionDateTime":"' || time_text || '"}' AS record_value,
    amount, time_text
FROM spelled
