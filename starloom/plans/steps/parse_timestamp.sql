SELECT msg_partition, msg_offset, registered_date, dob FROM timed_deliveries
