SELECT response_id, email FROM first_profiles WHERE email IS NULL OR contains(email, '@')
