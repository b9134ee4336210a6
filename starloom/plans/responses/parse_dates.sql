SELECT *,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z')
            THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S.%fZ') END AS producer_time,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z')
            THEN producer_time END AS consumer_time,
       consumer_time::DATE AS stored_day
FROM (
    SELECT response_id, unnest(['registered_date', 'dob']) AS field_name, unnest([registered_date, dob]) AS date_text
    FROM first_profiles
)
