SELECT registered_id, registered_date, years_since_registration FROM merged_rows WHERE table_name = 'register'
