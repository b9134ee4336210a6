SELECT response_id, r.reject_reason AS first_reason,
       CASE WHEN first_reason NOT IN ('unparseable_coordinates', 'invalid_coordinates') THEN first_reason
            WHEN NOT contains(p.email, '@') THEN 'invalid_email' END AS remaining_reason,
       CASE WHEN remaining_reason IS NULL THEN r.user_id END AS published_user_id
FROM judged_responses r LEFT JOIN first_profiles p USING (response_id)
WHERE r.reject_reason IS NOT NULL
