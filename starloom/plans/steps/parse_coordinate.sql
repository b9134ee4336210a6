SELECT response_id, coordinates_latitude, coordinates_longitude, latitude, longitude FROM first_profiles
