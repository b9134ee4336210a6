SELECT login_id,
       lower(md5) = md5(password || salt) AS md5_ok,
       lower(sha1) = sha1(password || salt) AS sha1_ok,
       lower(sha256) = sha256(password || salt) AS sha256_ok,
       CASE WHEN password IS NOT NULL THEN count(*) OVER (PARTITION BY password) - 1 END AS same_password,
       CASE WHEN username IS NOT NULL THEN count(*) OVER (PARTITION BY username) - 1 END AS same_username
FROM stored_login
