WITH claims AS (
    SELECT DISTINCT ON (h.user_id, h.table_name) h.*, to_json(m) AS sent
    FROM held_keys h JOIN user_messages m USING (user_id)
    WHERE h.row_key = CASE h.table_name WHEN 'location' THEN m.location_id WHEN 'contact' THEN m.contact_id END
    ORDER BY sighting
)
SELECT claims.user_id, table_name, column_name, row_key,
       to_json(s) ->> column_name AS stored_value, sent ->> column_name AS sent_value
FROM claims JOIN stored_rows s USING (table_name, row_key) JOIN warehouse_columns USING (table_name)
WHERE stored_value IS DISTINCT FROM sent_value
