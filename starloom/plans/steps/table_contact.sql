SELECT msg_partition, msg_offset, contact_id, phone, cell, email FROM star_records
