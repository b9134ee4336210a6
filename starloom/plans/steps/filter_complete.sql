SELECT response_id, user_id FROM first_profiles WHERE coalesce(null_fields, '') = ''
