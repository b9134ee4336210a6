SELECT response_id, gender, nationality AS nat, email, phone, cell,
       street_number AS location_street_number, street_name AS location_street_name, city AS location_city,
       state AS location_state, country AS location_country, postcode AS location_postcode,
       coordinates_latitude AS location_coordinates_latitude, coordinates_longitude AS location_coordinates_longitude,
       user_id AS login_uuid, username AS login_username, password AS login_password, salt AS login_salt,
       md5 AS login_md5, sha1 AS login_sha1, sha256 AS login_sha256, dob AS dob_date, age AS dob_age, registered_date
FROM first_profiles
