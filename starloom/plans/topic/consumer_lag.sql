WITH messages AS (
    SELECT *, msg_offset >= coalesce(start_offset, msg_offset) AS is_unread
    FROM (SELECT DISTINCT * FROM deliveries) FULL JOIN saved_positions USING (msg_partition)
)
SELECT msg_partition, start_offset AS committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
       greatest(0, end_offset - coalesce(start_offset, min(msg_offset)) - unread_messages) AS lost_offsets,
       min(msg_timestamp) FILTER (is_unread) AS oldest_unread
FROM messages
GROUP BY msg_partition, start_offset
