SELECT run_id, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_failures,
       count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(DISTINCT user_id) FILTER (reject_reason IS NULL) AS accepted_users,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, max(pause_us) // 1000 AS longest_pause_ms
FROM (
    SELECT *,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id ORDER BY fetched_at) AS pause_us
    FROM judged_responses
)
GROUP BY run_id
