-- The messages that all six tables can take.
SELECT msg_partition, msg_offset FROM star_rows GROUP BY ALL HAVING bool_and(verdict = 'storable')
