SELECT *,
       max(msg_timestamp) OVER (
           PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       (epoch_us(newest_before) - epoch_us(msg_timestamp)) // 1000 AS lateness_ms
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_timestamp FROM deliveries)
QUALIFY msg_timestamp < newest_before
