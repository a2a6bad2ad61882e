-- Each key with the totals of all keys that shared names connect it to.
WITH RECURSIVE used AS (
    SELECT * FROM ${archived_transactions} WHERE record_key <> ''
), links AS (
    SELECT record_key AS here, client_name AS there FROM used WHERE client_name <> ''
    UNION
    SELECT client_name, record_key FROM used WHERE client_name <> ''
), reached AS (
    SELECT DISTINCT record_key AS origin, record_key AS here FROM used
    UNION
    SELECT origin, there FROM reached JOIN links USING (here)
), members AS (
    SELECT record_key, group_key, sum(amount) AS amount, count(*) AS transactions
    FROM used JOIN (SELECT here, min(origin) AS group_key FROM reached GROUP BY here)
        ON here = record_key
    GROUP BY ALL
)
SELECT record_key, group_key, count(*) OVER whole_group AS group_keys,
    sum(amount) OVER whole_group AS group_total_amount,
    (sum(transactions) OVER whole_group)::BIGINT AS group_transaction_count
FROM members
WINDOW whole_group AS (PARTITION BY group_key)
