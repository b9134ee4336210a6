SELECT response_id, registered_date, years_since_registration FROM first_profiles
