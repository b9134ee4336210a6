WITH measured AS (
    SELECT table_name, {
        'row_count': count(*),
        'filled': count(COLUMNS(* EXCLUDE (table_name))),
        'blank': count_if(trim(COLUMNS(* EXCLUDE (table_name))::VARCHAR, ' ') = '')::BIGINT,
        'different': count(DISTINCT COLUMNS(* EXCLUDE (table_name))),
        'least': min(COLUMNS(* EXCLUDE (table_name)))::VARCHAR,
        'greatest': max(COLUMNS(* EXCLUDE (table_name)))::VARCHAR,
        'longest': max(length(COLUMNS(* EXCLUDE (table_name))::VARCHAR))::INTEGER
    }
    FROM stored_rows
    GROUP BY table_name
)
SELECT table_name, column_name, coalesce(m.row_count, 0) AS row_count,
       coalesce(m.row_count - m.filled, 0) AS null_values, coalesce(m.blank, 0) AS blank_values,
       coalesce(m.different, 0) AS distinct_values, m.least AS min_value, m.greatest AS max_value,
       CASE WHEN data_type = 'varchar' THEN m.longest END AS longest_text, max_length
FROM warehouse_columns
LEFT JOIN (UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE m)
    USING (table_name, column_name)
