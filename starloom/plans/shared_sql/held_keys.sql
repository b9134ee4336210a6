-- The key that each stored user holds for each of the five other tables.
SELECT user_id,
       unnest(['location', 'contact', 'login', 'register', 'date_of_birth']) AS table_name,
       unnest([location_id, contact_id, login_id, registered_id, dob_id]) AS row_key
FROM stored_user
