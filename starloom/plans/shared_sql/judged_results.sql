-- Every flat result with its coordinates as numbers, its null fields and its first failure.
WITH measured AS (
    SELECT *, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *' AS number_form,
           CASE WHEN regexp_full_match(coordinates_latitude, number_form)
                THEN coalesce(TRY_CAST(coordinates_latitude AS DOUBLE), 'inf') END AS latitude,
           CASE WHEN regexp_full_match(coordinates_longitude, number_form)
                THEN coalesce(TRY_CAST(coordinates_longitude AS DOUBLE), 'inf') END AS longitude,
           to_json(struct_pack(user_id, login_id, gender, nationality, street, city, state, country, postcode,
                               coordinates_latitude, coordinates_longitude, phone, cell, email, username, password,
                               salt, md5, sha1, sha256, registered_date, years_since_registration, dob, age)) AS fields,
           array_to_string(list_filter(json_keys(fields), lambda name: (fields ->> name) IS NULL), ',') AS null_fields
    FROM flat_results
)
SELECT *, CASE WHEN registered_at IS NULL THEN 'bad_registered_date'
               WHEN null_fields <> '' THEN 'missing_fields'
               WHEN age < 0 THEN 'invalid_age'
               WHEN latitude IS NULL THEN 'unparseable_coordinates'
               WHEN latitude NOT BETWEEN -90 AND 90 THEN 'invalid_coordinates'
               WHEN longitude IS NULL THEN 'unparseable_coordinates'
               WHEN longitude NOT BETWEEN -180 AND 180 THEN 'invalid_coordinates'
               WHEN NOT contains(email, '@') THEN 'invalid_email' END AS reject_reason
FROM measured
