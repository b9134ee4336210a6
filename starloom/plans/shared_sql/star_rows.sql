-- The six rows of each message, each with its table's verdict.
SELECT DISTINCT msg_timestamp, msg_partition, msg_offset, table_name, row_key,
       CASE WHEN row_key IS NULL THEN 'null_key' WHEN too_long THEN 'value_too_long' ELSE 'storable' END AS verdict,
       * EXCLUDE (msg_timestamp, msg_partition, msg_offset, table_name, row_key, too_long)
FROM (
    SELECT COLUMNS('^msg_'), 'user' AS table_name, user_id AS row_key,
           user_id, dob_id, registered_id, location_id, login_id, contact_id, gender, nationality,
           greatest(length(user_id), length(login_id)) > 36 OR length(gender) > 10 OR length(nationality) > 50
           OR greatest(length(dob_id), length(registered_id), length(location_id), length(contact_id)) > 255 AS too_long
    FROM star_records
    UNION ALL BY NAME
    SELECT COLUMNS('^msg_'), 'location' AS table_name, location_id AS row_key,
           location_id, street, city, state, country, postcode, coordinates_latitude, coordinates_longitude,
           length(postcode) > 50
           OR greatest(length(location_id), length(street), length(city), length(state), length(country),
                       length(coordinates_latitude), length(coordinates_longitude)) > 255 AS too_long
    FROM star_records
    UNION ALL BY NAME
    SELECT COLUMNS('^msg_'), 'contact' AS table_name, contact_id AS row_key, contact_id, phone, cell, email,
           greatest(length(phone), length(cell)) > 20 OR greatest(length(contact_id), length(email)) > 255 AS too_long
    FROM star_records
    UNION ALL BY NAME
    SELECT COLUMNS('^msg_'), 'login' AS table_name, login_id AS row_key,
           login_id, username, password, salt, md5, sha1, sha256,
           length(login_id) > 36
           OR greatest(length(username), length(password), length(salt), length(md5), length(sha1),
                       length(sha256)) > 255 AS too_long
    FROM star_records
    UNION ALL BY NAME
    SELECT COLUMNS('^msg_'), 'register' AS table_name, registered_id AS row_key,
           registered_id, registered_date, years_since_registration, length(registered_id) > 255 AS too_long
    FROM star_records
    UNION ALL BY NAME
    SELECT COLUMNS('^msg_'), 'date_of_birth' AS table_name, dob_id AS row_key,
           dob_id, dob, age, length(dob_id) > 255 AS too_long
    FROM star_records
)
