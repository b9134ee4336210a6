WITH places AS (
    SELECT location_id, TRY_CAST(coordinates_latitude AS DOUBLE) AS latitude,
           TRY_CAST(coordinates_longitude AS DOUBLE) AS longitude
    FROM stored_profiles
    WHERE regexp_full_match(COLUMNS('^coordinates_'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT least(floor(latitude), 89)::INTEGER AS cell_latitude, least(floor(longitude), 179)::INTEGER AS cell_longitude,
       count(*) AS users, count(DISTINCT location_id) AS locations,
       count(*) / (SELECT count(*) FROM places) AS user_share
FROM places
GROUP BY 1, 2
