SELECT * EXCLUDE (reject_reason) FROM flat_records
