WITH fields AS (
    FROM user_messages UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (
        gender, nationality, street, city, state, country, postcode, phone, cell, email, username))
)
SELECT msg_partition, msg_offset, field_name, user_id, msg_timestamp AS changed_at,
       lag(new_value) OVER (PARTITION BY user_id, field_name ORDER BY sighting) AS old_value, new_value
FROM fields
QUALIFY sighting > 1 AND old_value IS DISTINCT FROM new_value
