SELECT table_name,
       count(DISTINCT row_key) FILTER (verdict = 'storable' AND table_name <> 'contact') AS stored_rows,
       count(*) FILTER (verdict <> 'storable') AS refused,
       count(*) FILTER (verdict = 'storable' AND table_name = 'contact') AS dead_letters
FROM (SELECT DISTINCT table_name FROM warehouse_columns) LEFT JOIN star_rows USING (table_name)
GROUP BY table_name
