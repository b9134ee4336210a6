SELECT * EXCLUDE (response_id) FROM valid_records
