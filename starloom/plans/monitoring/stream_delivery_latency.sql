SELECT DISTINCT ON (response_id) response_id, r.user_id, fetched_at, msg_partition, msg_offset,
       (epoch_us(msg_timestamp) - epoch_us(fetched_at)) // 1000 AS latency_ms
FROM judged_responses r
LEFT JOIN user_messages m
       ON m.user_id = r.user_id AND msg_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
WHERE reject_reason IS NULL
ORDER BY sighting
