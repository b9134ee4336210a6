WITH cohorts AS (
    SELECT nationality, date_trunc('month', registered_date)::DATE AS cohort_month, count(*) AS users
    FROM stored_profiles
    WHERE registered_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, (sum(c.users) OVER (PARTITION BY c.nationality ORDER BY c.cohort_month))::BIGINT AS cumulative_users,
       coalesce(before.users, 0) AS previous_month_users
FROM cohorts c
LEFT JOIN cohorts before ON before.nationality IS NOT DISTINCT FROM c.nationality
                        AND before.cohort_month + INTERVAL 1 MONTH = c.cohort_month
