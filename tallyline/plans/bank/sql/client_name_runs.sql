-- Each unbroken run of one client name under a key.
WITH marked AS (
    SELECT *, row_number() OVER arrival = 1
        OR client_name IS DISTINCT FROM lag(client_name) OVER arrival AS opens
    FROM ${archived_transactions}
    WINDOW arrival AS (PARTITION BY record_key ORDER BY partition_no, record_offset)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY record_key ORDER BY partition_no, record_offset) AS version_no
    FROM marked
)
SELECT record_key, version_no, client_name, partition_no, record_offset,
    count(*) OVER (PARTITION BY record_key, version_no) AS transaction_count,
    version_no = max(version_no) OVER (PARTITION BY record_key) AS is_current
FROM numbered
QUALIFY opens
