SELECT *, users / sum(users) OVER (PARTITION BY nationality) AS nationality_share
FROM (
    SELECT nationality, nullif(lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' ')), '') AS email_domain,
           count(*) AS users
    FROM (SELECT DISTINCT ON (user_id) * FROM user_messages ORDER BY sighting DESC)
    GROUP BY ALL
)
