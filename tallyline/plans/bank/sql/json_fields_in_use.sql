-- The top-level fields and JSON types of the bank records that are objects.
WITH fields AS (
    SELECT record_time, record_value, unnest(json_keys(record_value)) AS field_name
    FROM bank_records
    WHERE json_valid(record_value)
), typed AS (
    SELECT *, lower(json_type(record_value, '$."' || field_name || '"')) AS kind FROM fields
)
SELECT field_name,
    CASE
        WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind
    END AS json_type,
    count(*) AS record_count, min(record_time) AS first_seen, max(record_time) AS last_seen,
    field_name IN ('clientName', 'amount', 'transactionDateTime') AS in_schema
FROM typed
GROUP BY ALL
