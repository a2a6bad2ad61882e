-- Each key's last well-formed published summary, unless the key was deleted after it.
SELECT * FROM (
    SELECT * FROM ${published_client_summaries}
    WHERE status <> 'malformed'
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY partition_no DESC, record_offset DESC) = 1
)
WHERE status = 'summary'
