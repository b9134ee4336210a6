WITH starting AS (
    SELECT * EXCLUDE (missing_rows) FROM stored_profiles
), latest AS (
    SELECT DISTINCT ON (user_id) * EXCLUDE (msg_partition, msg_offset)
    FROM star_records SEMI JOIN whole_messages USING (msg_partition, msg_offset)
    ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
), changed AS (
    SELECT * EXCLUDE (msg_timestamp) FROM latest EXCEPT SELECT * FROM starting
)
SELECT * EXCLUDE (msg_timestamp),
       CASE WHEN user_id NOT IN (SELECT user_id FROM starting) THEN 'inserted'
            WHEN user_id IN (SELECT user_id FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS upsert_action,
       msg_timestamp AS updated_at
FROM latest
UNION ALL
SELECT *, 'unchanged', NULL FROM starting ANTI JOIN latest USING (user_id)
