SELECT *, responses / sum(responses) OVER (PARTITION BY fetch_day) AS day_share
FROM (
    SELECT fetched_at::DATE AS fetch_day, coalesce(reject_reason, 'accepted') AS outcome,
           count(*) AS responses, count(DISTINCT user_id) AS users
    FROM judged_responses
    GROUP BY 1, 2
)
