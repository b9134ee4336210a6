WITH marked AS (
    SELECT *, to_json([street, city, state, country, postcode]) AS address,
           address IS DISTINCT FROM lag(address) OVER (PARTITION BY user_id ORDER BY sighting) AS has_moved
    FROM user_messages
), stretches AS (
    SELECT user_id, address_version, street, city, state, country, postcode,
           min(msg_timestamp) AS valid_from, count(*) AS messages
    FROM (
        SELECT *,
               (count(*) FILTER (has_moved) OVER (PARTITION BY user_id ORDER BY sighting))::INTEGER AS address_version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (messages), lead(valid_from) OVER (PARTITION BY user_id ORDER BY address_version) AS valid_to,
       valid_to IS NULL AS is_current, messages
FROM stretches
