SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(member.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN member.type = 'DOUBLE' THEN 'decimal'
            ELSE lower(member.type) END AS json_type,
       declared_type, count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM (
    SELECT msg_timestamp, key, value, type FROM (SELECT DISTINCT * FROM deliveries), json_each(document)
) member
LEFT JOIN (
    SELECT DISTINCT column_name, IF(data_type = 'int', 'int', 'string') AS declared_type FROM warehouse_columns
) ON column_name = member.key
GROUP BY ALL
