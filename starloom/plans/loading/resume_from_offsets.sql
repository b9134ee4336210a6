SELECT DISTINCT msg_partition, msg_offset, msg_timestamp, user_id, start_offset
FROM decoded_deliveries LEFT JOIN saved_positions USING (msg_partition)
WHERE start_offset IS NULL OR msg_offset >= start_offset
