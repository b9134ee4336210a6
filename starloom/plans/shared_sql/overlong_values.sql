-- Each text of each message that is longer than its column in some table.
SELECT msg_partition, msg_offset, table_name, column_name, length(text)::INTEGER AS actual_length, max_length
FROM (
    UNPIVOT (SELECT DISTINCT * EXCLUDE (msg_timestamp, age, years_since_registration) FROM decoded_deliveries)
    ON COLUMNS(* EXCLUDE (msg_partition, msg_offset)) INTO NAME column_name VALUE text
) JOIN warehouse_columns USING (column_name)
WHERE length(text) > max_length
