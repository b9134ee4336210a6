SELECT response_id, registered_date, registered_at FROM first_profiles
