-- The first profiles as the 28 fields of a message, in their order.
SELECT response_id, reject_reason, user_id, dob_id, registered_id, location_id, login_id, contact_id, gender,
       nationality, street, city, state, country, postcode, coordinates_latitude, coordinates_longitude, phone, cell,
       email, username, password, salt, md5, sha1, sha256, registered_date, years_since_registration, dob, age
FROM first_profiles
