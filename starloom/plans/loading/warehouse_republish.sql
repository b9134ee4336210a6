SELECT * EXCLUDE (missing_rows)
         REPLACE (registered_date || 'T00:00:00.000Z' AS registered_date, dob || 'T00:00:00.000Z' AS dob),
       28 AS field_count
FROM stored_profiles
