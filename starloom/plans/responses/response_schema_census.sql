WITH RECURSIVE members AS (
    SELECT response_id, NULL::VARCHAR AS json_path, document -> '$.results[0]' AS value
    FROM scanned_responses
    UNION ALL
    SELECT response_id, concat_ws('.', json_path, child.key), child.value
    FROM members, json_each(members.value) child
    WHERE json_type(members.value) = 'OBJECT'
)
SELECT json_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'decimal'
            ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT response_id) AS responses, min(response_id) AS first_response_id,
       regexp_full_match(json_path, 'gender|nat|email|phone|cell|dob\.(date|age)|registered\.date'
           || '|location\.(street\.(number|name)|city|state|country|postcode|coordinates\.(latitude|longitude))'
           || '|login\.(uuid|username|password|salt|md5|sha1|sha256)') AS is_read
FROM members
WHERE json_path IS NOT NULL
GROUP BY ALL
