-- The deliveries with their two dates as instants, null where the consumer cannot read them.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(registered_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z')
         THEN try_strptime(registered_date, '%Y-%m-%dT%H:%M:%S.%fZ') END AS registered_date,
    CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z')
         THEN try_strptime(dob, '%Y-%m-%dT%H:%M:%S.%fZ') END AS dob)
FROM decoded_deliveries
