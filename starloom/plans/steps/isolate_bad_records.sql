SELECT response_id, http_status, outcome, reject_reason, body
FROM judged_responses
WHERE reject_reason IN ('malformed_response', 'bad_registered_date', 'unparseable_coordinates')
