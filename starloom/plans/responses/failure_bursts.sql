SELECT first(response_id ORDER BY place) AS first_response_id, run_id,
       last(response_id ORDER BY place) AS last_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS failures, count(*) FILTER (http_status IS NULL) AS timeouts
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS stretch
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, response_id) AS place
        FROM scanned_responses
    )
    WHERE outcome <> 'ok'
)
GROUP BY run_id, stretch
HAVING count(*) >= 3
