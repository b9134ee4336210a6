-- What a load of the whole topic leaves in six empty tables.
SELECT * EXCLUDE (msg_timestamp, msg_partition, msg_offset, offer_number) FROM offers WHERE offer_number = 1
