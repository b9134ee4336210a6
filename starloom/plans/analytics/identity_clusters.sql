WITH RECURSIVE contacts AS (
    SELECT user_id, 'phone ' || trim(phone, ' ') AS contact FROM user_messages WHERE trim(phone, ' ') <> ''
    UNION
    SELECT user_id, 'email ' || lower(trim(email, ' ')) FROM user_messages WHERE contains(email, '@')
), steps AS (
    SELECT 'user ' || user_id AS here, contact AS there FROM contacts
    UNION ALL
    SELECT contact, 'user ' || user_id FROM contacts
), reached AS (
    SELECT DISTINCT user_id, 'user ' || user_id AS here FROM user_messages
    UNION
    SELECT user_id, there FROM reached JOIN steps USING (here)
)
SELECT user_id, min(here[6:]) AS cluster_id, count(*) AS cluster_size
FROM reached
WHERE starts_with(here, 'user ')
GROUP BY user_id
