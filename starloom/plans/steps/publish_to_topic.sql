SELECT source_id, 'users_created' AS topic, NULL::BLOB AS msg_key, msg_value FROM encoded_records
