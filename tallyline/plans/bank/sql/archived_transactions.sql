-- The archived rows that have a key, an amount and a time, without copies.
SELECT DISTINCT * FROM bank_archive
WHERE record_key IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL
