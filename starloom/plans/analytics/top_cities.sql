SELECT country, (row_number() OVER (PARTITION BY country ORDER BY users DESC, state, city))::INTEGER AS city_rank,
       state, city, users, users / sum(users) OVER (PARTITION BY country) AS country_share
FROM (
    SELECT country, state, city, count(*) AS users
    FROM stored_profiles
    WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
QUALIFY city_rank <= 10
