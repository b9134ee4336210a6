-- Every response with its parsed body, its results and whether it is usable.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), TRY_CAST(body AS JSON) AS document
    FROM api_responses
), checked AS (
    SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY' THEN document -> '$.results[*]' END AS results,
           json_type(document) = 'OBJECT'
           AND coalesce(json_type(document, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
           AND list_has_all(['OBJECT', 'NULL'], flatten([
               json_type(document, '$.results[*]'),
               json_type(document, '$.results[*].location'),
               json_type(document, '$.results[*].location.street'),
               json_type(document, '$.results[*].location.coordinates'),
               json_type(document, '$.results[*].login'),
               json_type(document, '$.results[*].dob'),
               json_type(document, '$.results[*].registered')]))
           AND [] = list_filter(json_extract(document, '$.results[*].dob.age'), lambda age:
               json_type(age) <> 'NULL'
               AND NOT (json_type(age) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(age AS INTEGER) IS NOT NULL)) AS fits
    FROM parsed
)
SELECT * EXCLUDE (fits) REPLACE (CASE WHEN fits THEN results END AS results),
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
            WHEN fits IS NOT TRUE THEN 'corrupt'
            WHEN json_type(results[1]) = 'OBJECT' THEN 'ok'
            ELSE 'no_result' END AS outcome
FROM checked
