SELECT date_trunc('hour', msg_timestamp) AS window_start, nationality,
       count(*) AS messages, count(DISTINCT user_id) AS users, avg(age) AS mean_age
FROM user_messages
GROUP BY ALL
