SELECT login_id, username, password, salt, md5, sha1, sha256 FROM merged_rows WHERE table_name = 'login'
