SELECT table_name, column_position, column_name, data_type, max_length, column_position = 1 AS is_key,
       (SELECT count(*) FROM stored_rows s WHERE s.table_name = c.table_name) AS row_count
FROM warehouse_columns c
