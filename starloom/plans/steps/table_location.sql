SELECT msg_partition, msg_offset, location_id, street, city, state, country, postcode,
       coordinates_latitude, coordinates_longitude
FROM star_records
