-- Every response with its user and its first failure.
SELECT r.* EXCLUDE (document, results), p.user_id, p.null_fields,
       CASE WHEN outcome = 'ok' THEN p.reject_reason ELSE 'malformed_response' END AS reject_reason
FROM scanned_responses r LEFT JOIN first_profiles p USING (response_id)
