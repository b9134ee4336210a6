SELECT response_id, coordinates_latitude, coordinates_longitude
FROM first_profiles
WHERE (coordinates_latitude IS NULL OR latitude BETWEEN -90 AND 90)
  AND (coordinates_longitude IS NULL OR longitude BETWEEN -180 AND 180)
