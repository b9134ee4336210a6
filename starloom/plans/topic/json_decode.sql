SELECT * EXCLUDE (msg_timestamp) FROM decoded_deliveries
