SELECT response_id, street_number AS number, street_name AS name, street FROM first_profiles
