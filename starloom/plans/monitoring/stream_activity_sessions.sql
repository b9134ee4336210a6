WITH marked AS (
    SELECT *, msg_timestamp > lag(msg_timestamp) OVER in_time + INTERVAL 5 MINUTE AS follows_silence
    FROM (SELECT DISTINCT * FROM deliveries)
    WINDOW in_time AS (PARTITION BY msg_partition ORDER BY msg_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY msg_partition ORDER BY msg_timestamp) AS session
    FROM marked
)
SELECT msg_partition, min(msg_timestamp) AS session_start, max(msg_timestamp) AS session_end,
       count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM numbered
GROUP BY msg_partition, session
