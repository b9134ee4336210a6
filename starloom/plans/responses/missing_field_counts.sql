SELECT fetched_at::DATE AS fetch_day, field_name, count(*) AS records,
       count(*) FILTER ((fields ->> field_name) IS NULL) AS null_values,
       count(*) FILTER (trim(fields ->> field_name, ' ') = '') AS blank_values,
       count(*) FILTER (trim(fields ->> field_name, ' ') = '' AND reject_reason IS NULL) AS blank_accepted
FROM (SELECT *, unnest(json_keys(fields)) AS field_name FROM first_profiles)
GROUP BY ALL
