-- Every result of every response as a flat profile.
WITH elements AS (
    SELECT response_id, fetched_at, unnest(results) AS p, (generate_subscripts(results, 1) - 1)::INTEGER AS result_index
    FROM scanned_responses
)
SELECT response_id, fetched_at, result_index,
       p ->> '$.login.uuid' AS user_id, user_id AS login_id, p ->> '$.gender' AS gender, p ->> '$.nat' AS nationality,
       p ->> '$.location.street.number' AS street_number, p ->> '$.location.street.name' AS street_name,
       street_number || ' ' || street_name AS street,
       p ->> '$.location.city' AS city, p ->> '$.location.state' AS state,
       p ->> '$.location.country' AS country, p ->> '$.location.postcode' AS postcode,
       p ->> '$.location.coordinates.latitude' AS coordinates_latitude,
       p ->> '$.location.coordinates.longitude' AS coordinates_longitude,
       p ->> '$.phone' AS phone, p ->> '$.cell' AS cell, p ->> '$.email' AS email,
       p ->> '$.login.username' AS username, p ->> '$.login.password' AS password, p ->> '$.login.salt' AS salt,
       p ->> '$.login.md5' AS md5, p ->> '$.login.sha1' AS sha1, p ->> '$.login.sha256' AS sha256,
       p ->> '$.registered.date' AS registered_date, p ->> '$.dob.date' AS dob, (p ->> '$.dob.age')::INTEGER AS age,
       left(sha256(dob), 32) AS dob_id, left(sha256(registered_date), 32) AS registered_id,
       left(sha256(street || ' ' || postcode), 32) AS location_id, left(sha256(phone), 32) AS contact_id,
       CASE WHEN regexp_full_match(registered_date, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z')
            THEN try_strptime(registered_date, '%Y-%m-%dT%H:%M:%S.%fZ') END AS registered_at,
       (2025 - year(registered_at))::INTEGER AS years_since_registration
FROM elements
WHERE json_type(p) = 'OBJECT'
