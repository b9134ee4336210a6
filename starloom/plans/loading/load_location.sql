SELECT location_id, street, city, state, country, postcode, coordinates_latitude, coordinates_longitude
FROM merged_rows WHERE table_name = 'location'
