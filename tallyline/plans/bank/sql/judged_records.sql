-- Bank records with their decoded fields and what, if anything, is wrong with the value.
-- Amounts are put in quotes first, because DuckDB would read a JSON number as a double.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
            THEN regexp_replace(record_value, '("amount"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
        END AS body
    FROM bank_records
), fields AS (
    SELECT *, body ->> 'amount' AS amount_text, body ->> 'transactionDateTime' AS time_text
    FROM parsed
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DECIMAL(38, 20))
        END AS amount,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?')
            THEN try_cast(left(time_text, 26) AS TIMESTAMP)
        END AS transaction_time
    FROM fields
)
SELECT partition_no, record_offset, record_time, record_key, record_value,
    body ->> 'clientName' AS client_name, amount, transaction_time,
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN body IS NULL THEN 'not_object'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN transaction_time IS NULL THEN 'bad_time'
        WHEN json_type(body, 'clientName') NOT IN ('VARCHAR', 'NULL') THEN 'bad_name'
    END AS fault
FROM typed
