-- The valid records with their dates as stored, and whether each table's widths hold them.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(registered_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z')
                THEN try_strptime(registered_date, '%Y-%m-%dT%H:%M:%S.%fZ')::DATE END AS registered_date,
           CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z')
                THEN try_strptime(dob, '%Y-%m-%dT%H:%M:%S.%fZ')::DATE END AS dob),
       length(user_id) <= 36 AND length(gender) <= 10 AND length(nationality) <= 50 AS fits_user,
       length(postcode) <= 50
       AND greatest(length(street), length(city), length(state), length(country), length(coordinates_latitude),
                    length(coordinates_longitude)) <= 255 AS fits_location,
       greatest(length(phone), length(cell)) <= 20 AND length(email) <= 255 AS fits_contact,
       length(login_id) <= 36
       AND greatest(length(username), length(password), length(salt), length(md5), length(sha1),
                    length(sha256)) <= 255 AS fits_login
FROM valid_records
