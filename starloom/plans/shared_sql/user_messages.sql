-- Each message that names a user, once, numbered among that user's messages.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS sighting
FROM (SELECT DISTINCT * FROM decoded_deliveries WHERE user_id IS NOT NULL)
