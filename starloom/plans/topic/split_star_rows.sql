SELECT * EXCLUDE (msg_timestamp) FROM star_rows
