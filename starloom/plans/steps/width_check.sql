SELECT table_name, column_name, max_length, count(*) AS messages, max(actual_length) AS longest_text
FROM overlong_values
GROUP BY ALL
