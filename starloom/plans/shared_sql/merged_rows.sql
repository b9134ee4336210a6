-- The stored rows, and the first offer for every other key.
SELECT * FROM stored_rows
UNION ALL BY NAME
SELECT * FROM loaded_rows ANTI JOIN stored_rows USING (table_name, row_key)
