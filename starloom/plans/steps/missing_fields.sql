SELECT response_id, null_fields AS missing_fields FROM first_profiles WHERE null_fields <> ''
