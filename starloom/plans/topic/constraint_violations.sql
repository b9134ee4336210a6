SELECT msg_partition, msg_offset, table_name, column_name, 'value_too_long' AS violation, actual_length, max_length
FROM overlong_values
UNION ALL
SELECT msg_partition, msg_offset, table_name, column_name, 'null_key', NULL, NULL
FROM star_rows JOIN warehouse_columns USING (table_name)
WHERE row_key IS NULL AND column_position = 1
