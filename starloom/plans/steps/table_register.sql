SELECT msg_partition, msg_offset, registered_id, registered_date, years_since_registration FROM star_records
