SELECT response_id, outcome, len(results)::INTEGER AS result_count, user_id AS uuid, nationality AS nat
FROM scanned_responses LEFT JOIN first_profiles USING (response_id)
