SELECT table_name, row_key, msg_partition, msg_offset
FROM offers ANTI JOIN stored_rows USING (table_name, row_key)
WHERE offer_number = 1
