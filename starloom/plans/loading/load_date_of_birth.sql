SELECT dob_id, dob, age FROM merged_rows WHERE table_name = 'date_of_birth'
