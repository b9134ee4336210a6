-- The 28 fields of every delivery.
SELECT msg_timestamp, msg_partition, msg_offset,
       document ->> 'user_id' AS user_id,
       document ->> 'dob_id' AS dob_id,
       document ->> 'registered_id' AS registered_id,
       document ->> 'location_id' AS location_id,
       document ->> 'login_id' AS login_id,
       document ->> 'contact_id' AS contact_id,
       document ->> 'gender' AS gender,
       document ->> 'nationality' AS nationality,
       document ->> 'street' AS street,
       document ->> 'city' AS city,
       document ->> 'state' AS state,
       document ->> 'country' AS country,
       document ->> 'postcode' AS postcode,
       document ->> 'coordinates_latitude' AS coordinates_latitude,
       document ->> 'coordinates_longitude' AS coordinates_longitude,
       document ->> 'phone' AS phone,
       document ->> 'cell' AS cell,
       document ->> 'email' AS email,
       document ->> 'username' AS username,
       document ->> 'password' AS password,
       document ->> 'salt' AS salt,
       document ->> 'md5' AS md5,
       document ->> 'sha1' AS sha1,
       document ->> 'sha256' AS sha256,
       document ->> 'registered_date' AS registered_date,
       CASE WHEN json_type(document, 'years_since_registration') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> 'years_since_registration' AS INTEGER) END AS years_since_registration,
       document ->> 'dob' AS dob,
       CASE WHEN json_type(document, 'age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> 'age' AS INTEGER) END AS age
FROM deliveries
