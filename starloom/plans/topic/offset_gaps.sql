SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_offsets,
       lag(msg_timestamp) OVER by_offset AS time_before, msg_timestamp AS time_after
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_timestamp FROM deliveries)
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
