WITH firsts AS (
    SELECT response_id,
           response_id = min(response_id) OVER (PARTITION BY user_id) AS in_user,
           response_id = min(response_id) OVER (PARTITION BY location_id) AS in_location,
           response_id = min(response_id) OVER (PARTITION BY contact_id) AS in_contact,
           response_id = min(response_id) OVER (PARTITION BY login_id) AS in_login,
           response_id = min(response_id) OVER (PARTITION BY registered_id) AS in_register,
           response_id = min(response_id) OVER (PARTITION BY dob_id) AS in_date_of_birth
    FROM measured_records
    WHERE fits_user AND fits_location AND fits_contact AND fits_login
)
SELECT response_id, user_id,
       coalesce(reject_reason, IF(firsts.in_user IS NULL, 'value_too_long', 'loaded')) AS outcome,
       coalesce(COLUMNS('^in_.*'), false) AS "\0"
FROM judged_responses LEFT JOIN firsts USING (response_id)
