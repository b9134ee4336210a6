-- The storable rows, numbered per table and key in the order of their arrival.
SELECT * EXCLUDE (verdict),
       row_number() OVER (PARTITION BY table_name, row_key ORDER BY msg_timestamp, msg_partition, msg_offset)
           AS offer_number
FROM star_rows
WHERE verdict = 'storable'
