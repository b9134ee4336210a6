SELECT * EXCLUDE (document), msg_timestamp::DATE AS msg_day FROM deliveries
