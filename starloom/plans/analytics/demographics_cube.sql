SELECT grouping(gender, nationality, age_band)::INTEGER AS rolled_up, gender, nationality, age_band,
       count(*) AS users, avg(age) FILTER (age >= 0) AS mean_age
FROM (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM stored_profiles)
GROUP BY CUBE (gender, nationality, age_band)
HAVING count(*) > 0
