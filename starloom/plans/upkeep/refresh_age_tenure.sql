SELECT *, old_value IS DISTINCT FROM new_value AS is_changed
FROM (
    SELECT 'register' AS table_name, registered_id AS row_key, years_since_registration AS old_value,
           coalesce(2025 - year(registered_date), old_value)::INTEGER AS new_value
    FROM stored_register
    UNION ALL
    SELECT 'date_of_birth', dob_id, age, coalesce(2025 - year(dob) - (dayofyear(dob) > 1)::INTEGER, age)::INTEGER
    FROM stored_date_of_birth
)
