-- The valid sell events with their title as the key.
SELECT partition_no, record_offset, movie_title AS record_key, ticket_count, seats
FROM ${valid_sales}
