SELECT msg_partition, msg_offset, dob_id, dob, age FROM star_records
