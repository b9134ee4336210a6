SELECT user_id, gender, nationality, country, state, city, year(dob)::INTEGER AS birth_year,
       nullif(lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' ')), '') AS email_domain,
       year(registered_date)::INTEGER AS registration_year
FROM stored_profiles
