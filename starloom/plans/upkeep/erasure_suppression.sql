SELECT * EXCLUDE (document)
FROM deliveries d
WHERE NOT EXISTS (
    SELECT * FROM topic_messages t WHERE t.msg_value IS NULL AND t.msg_key = encode(d.document ->> 'user_id')
)
