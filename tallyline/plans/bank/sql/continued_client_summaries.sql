-- The last published client summaries plus the records after the committed positions.
SELECT record_key, last(client_name ORDER BY live) AS client_name,
    sum(total_amount) AS total_amount, sum(transaction_count)::BIGINT AS transaction_count,
    max(latest_time) AS latest_time
FROM (
    SELECT false AS live, * FROM ${last_client_summaries}
    UNION ALL BY NAME
    SELECT true AS live, * FROM ${summaries_after_commits}
)
GROUP BY record_key
