-- The 33 columns of the warehouse, each with its width or, if it holds no text, its type.
SELECT table_name, place::INTEGER AS column_position, split_part(definition, ' ', 1) AS column_name,
       TRY_CAST(split_part(definition, ' ', 2) AS INTEGER) AS max_length,
       CASE WHEN max_length IS NULL THEN split_part(definition, ' ', 2) ELSE 'varchar' END AS data_type
FROM (VALUES
    ('user', ['user_id 36', 'dob_id 255', 'registered_id 255', 'location_id 255', 'login_id 36', 'contact_id 255',
              'gender 10', 'nationality 50']),
    ('location', ['location_id 255', 'street 255', 'city 255', 'state 255', 'country 255', 'postcode 50',
                  'coordinates_latitude 255', 'coordinates_longitude 255']),
    ('contact', ['contact_id 255', 'phone 20', 'cell 20', 'email 255']),
    ('login', ['login_id 36', 'username 255', 'password 255', 'salt 255', 'md5 255', 'sha1 255', 'sha256 255']),
    ('register', ['registered_id 255', 'registered_date date', 'years_since_registration int']),
    ('date_of_birth', ['dob_id 255', 'dob date', 'age int'])
) AS declared (table_name, definitions), unnest(definitions) WITH ORDINALITY AS listed (definition, place)
