SELECT contact_id, phone, cell, email FROM merged_rows WHERE table_name = 'contact'
