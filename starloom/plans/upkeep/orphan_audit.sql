SELECT table_name, user_id, row_key, IF(row_key IS NULL, 'null_reference', 'missing_row') AS problem
FROM held_keys ANTI JOIN stored_rows USING (table_name, row_key)
UNION ALL
SELECT table_name, NULL, row_key, 'unreferenced_row'
FROM stored_rows ANTI JOIN held_keys USING (table_name, row_key)
WHERE table_name <> 'user'
