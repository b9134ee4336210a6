SELECT DISTINCT ON (table_name, row_key)
       table_name, row_key, * EXCLUDE (table_name, row_key, msg_timestamp, offer_number)
FROM offers
SEMI JOIN whole_messages USING (msg_partition, msg_offset)
ANTI JOIN stored_rows USING (table_name, row_key)
ORDER BY offer_number
