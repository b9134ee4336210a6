SELECT registered_at IS NULL AS bad_date,
       coalesce(null_fields, '') NOT IN ('', 'years_since_registration') AS incomplete,
       (age < 0) IS TRUE AS bad_age,
       coordinates_latitude IS NOT NULL AND (latitude BETWEEN -90 AND 90) IS NOT TRUE
       OR coordinates_longitude IS NOT NULL AND (longitude BETWEEN -180 AND 180) IS NOT TRUE AS bad_coordinates,
       contains(email, '@') IS FALSE AS bad_email,
       count(*) AS records
FROM first_profiles
GROUP BY ALL
