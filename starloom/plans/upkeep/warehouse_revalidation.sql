WITH measured AS (
    SELECT *, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *' AS number_form,
           CASE WHEN regexp_full_match(coordinates_latitude, number_form)
                THEN coalesce(TRY_CAST(coordinates_latitude AS DOUBLE), 'inf') END AS latitude,
           CASE WHEN regexp_full_match(coordinates_longitude, number_form)
                THEN coalesce(TRY_CAST(coordinates_longitude AS DOUBLE), 'inf') END AS longitude,
           [user_id, dob_id, registered_id, location_id, login_id, contact_id, gender, nationality, street, city, state,
            country, postcode, coordinates_latitude, coordinates_longitude, phone, cell, email, username, password,
            salt, md5, sha1, sha256] AS texts
    FROM stored_profiles
)
SELECT user_id,
       CASE WHEN list_count(texts) < len(texts) OR registered_date IS NULL OR years_since_registration IS NULL
                 OR dob IS NULL OR age IS NULL THEN 'missing_fields'
            WHEN age < 0 THEN 'invalid_age'
            WHEN latitude IS NULL THEN 'unparseable_coordinates'
            WHEN latitude NOT BETWEEN -90 AND 90 THEN 'invalid_coordinates'
            WHEN longitude IS NULL THEN 'unparseable_coordinates'
            WHEN longitude NOT BETWEEN -180 AND 180 THEN 'invalid_coordinates'
            WHEN NOT contains(email, '@') THEN 'invalid_email'
            WHEN list_contains(texts, '') THEN 'empty_value'
            WHEN email LIKE '@%' OR email LIKE '%@' OR email LIKE '%@%@%' OR email LIKE '% %' THEN 'email_format'
       END AS reject_reason,
       reject_reason IS NULL AS in_warehouse, reject_reason IS NOT NULL AS in_quarantine
FROM measured
