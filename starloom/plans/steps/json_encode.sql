SELECT source_id, msg_value FROM encoded_records
