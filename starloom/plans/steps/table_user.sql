SELECT msg_partition, msg_offset, user_id, dob_id, registered_id, location_id, login_id, contact_id, gender, nationality
FROM star_records
