SELECT user_id, dob_id, registered_id, location_id, login_id, contact_id, gender, nationality
FROM loaded_rows WHERE table_name = 'user'
