-- The decoded bank records that have a key and a well-formed value.
SELECT * FROM ${judged_records} WHERE record_key IS NOT NULL AND fault IS NULL
