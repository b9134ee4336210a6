SELECT key_name, source_text, surrogate_key, count(*) AS records, min(response_id) AS first_response_id
FROM (
    SELECT response_id,
           unnest(['dob_id', 'registered_id', 'location_id', 'contact_id']) AS key_name,
           unnest([dob, registered_date, street || ' ' || postcode, phone]) AS source_text,
           unnest([dob_id, registered_id, location_id, contact_id]) AS surrogate_key
    FROM valid_records
)
GROUP BY ALL
