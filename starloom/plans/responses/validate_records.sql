SELECT response_id, user_id, reject_reason,
       CASE WHEN reject_reason = 'missing_fields' THEN null_fields END AS missing_fields
FROM judged_responses
