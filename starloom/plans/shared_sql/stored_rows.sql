-- The rows of the six stored tables, stacked.
SELECT 'user' AS table_name, user_id AS row_key, * FROM stored_user
UNION ALL BY NAME SELECT 'location' AS table_name, location_id AS row_key, * FROM stored_location
UNION ALL BY NAME SELECT 'contact' AS table_name, contact_id AS row_key, * FROM stored_contact
UNION ALL BY NAME SELECT 'login' AS table_name, login_id AS row_key, * FROM stored_login
UNION ALL BY NAME SELECT 'register' AS table_name, registered_id AS row_key, * FROM stored_register
UNION ALL BY NAME SELECT 'date_of_birth' AS table_name, dob_id AS row_key, * FROM stored_date_of_birth
