WITH offered AS (
    SELECT table_name, row_key, count(*) AS offers, min((msg_timestamp, msg_partition, msg_offset)) AS first
    FROM offers
    GROUP BY ALL
), stored AS (
    SELECT table_name, row_key, true AS is_stored FROM stored_rows
)
SELECT table_name, row_key, is_stored IS TRUE AS is_stored, coalesce(offers, 0) AS offers,
       coalesce(min(row_key) FILTER (stored.is_stored) OVER folded, arg_min(row_key, first) OVER folded) AS kept_key
FROM offered FULL JOIN stored USING (table_name, row_key)
WINDOW folded AS (PARTITION BY table_name, lower(row_key))
QUALIFY count(*) OVER folded > 1
