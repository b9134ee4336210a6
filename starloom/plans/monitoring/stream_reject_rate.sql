SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS responses, count(reject_reason) AS rejected,
       count(*) FILTER (reject_reason = 'malformed_response') AS malformed,
       rejected / responses AS reject_rate, responses >= 10 AND 4 * rejected >= responses AS is_alert
FROM (
    SELECT reject_reason, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM judged_responses
)
GROUP BY window_start
