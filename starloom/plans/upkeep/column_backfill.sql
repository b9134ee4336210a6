WITH sources AS (
    SELECT user_id, body ->> '$.results[0].name.first' AS first_name, body ->> '$.results[0].name.last' AS last_name,
           response_id AS source_response_id
    FROM (
        SELECT user_id, min(response_id) AS response_id, arg_min(body, response_id) AS body
        FROM judged_responses
        WHERE reject_reason IS NULL
        GROUP BY user_id
    )
)
SELECT * FROM stored_user LEFT JOIN sources USING (user_id)
