SELECT response_id, dob, dob_id, registered_date, registered_id, phone, contact_id FROM first_profiles
