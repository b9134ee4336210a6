SELECT table_name, row_key, users, msg_offset IS NOT NULL AS repaired, msg_partition, msg_offset
FROM (
    SELECT table_name, row_key, count(*) AS users
    FROM held_keys ANTI JOIN stored_rows USING (table_name, row_key)
    WHERE row_key IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM offers WHERE offer_number = 1) USING (table_name, row_key)
