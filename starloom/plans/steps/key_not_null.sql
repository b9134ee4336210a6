SELECT DISTINCT msg_partition, msg_offset,
       concat_ws(',', IF(user_id IS NULL, 'user_id', NULL), IF(location_id IS NULL, 'location_id', NULL),
                 IF(contact_id IS NULL, 'contact_id', NULL), IF(login_id IS NULL, 'login_id', NULL),
                 IF(registered_id IS NULL, 'registered_id', NULL), IF(dob_id IS NULL, 'dob_id', NULL)) AS null_keys
FROM decoded_deliveries
WHERE null_keys <> ''
