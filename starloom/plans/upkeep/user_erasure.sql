WITH erased AS (
    SELECT user_id FROM stored_user
    WHERE encode(user_id) IN (SELECT msg_key FROM topic_messages WHERE msg_value IS NULL)
)
SELECT 'user' AS table_name, user_id AS row_key FROM erased
UNION ALL (
    SELECT table_name, row_key FROM held_keys SEMI JOIN erased USING (user_id)
    INTERSECT
    SELECT table_name, row_key FROM stored_rows
    EXCEPT
    SELECT table_name, row_key FROM held_keys ANTI JOIN erased USING (user_id)
)
