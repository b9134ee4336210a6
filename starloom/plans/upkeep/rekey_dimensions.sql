WITH old_rows AS (
    SELECT table_name, row_key AS old_key,
           coalesce(left(sha256(coalesce(street || ' ' || postcode, phone)), 32), 'row-' || left(sha256(row_key), 32))
               AS new_key,
           (SELECT count(*) FROM held_keys h WHERE h.table_name = s.table_name AND h.row_key = s.row_key) AS users
    FROM stored_rows s
    WHERE table_name IN ('location', 'contact')
)
SELECT table_name, old_key, min(old_key) OVER merged AS survivor_key, new_key,
       count(*) OVER merged AS group_rows, (sum(users) OVER merged)::BIGINT AS group_users
FROM old_rows
WINDOW merged AS (PARTITION BY table_name, new_key)
