SELECT response_id, street, postcode, location_id FROM first_profiles
