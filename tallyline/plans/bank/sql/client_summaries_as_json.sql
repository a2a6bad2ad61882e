-- Client summaries as the JSON text that is published, beside its fields.
WITH spelled AS (
    SELECT *, replace(latest_time::VARCHAR, ' ', 'T') AS latest_time_text,
        regexp_replace(rtrim(total_amount::VARCHAR, '0'), '\.$', '.0') AS total_text
    FROM ${client_summaries}
)
SELECT record_key,
    '{"clientName":' || coalesce(to_json(client_name)::VARCHAR, 'null')
        || ',"totalAmount":' || total_text || ',"transactionCount":' || transaction_count
        || ',"latestTransactionDateTime":"' || latest_time_text || '"}' AS record_value,
    client_name, total_amount, transaction_count, latest_time_text
FROM spelled
