SELECT msg_partition, msg_offset, login_id, username, password, salt, md5, sha1, sha256 FROM star_records
