-- Each stored user with the rows that its keys lead to.
SELECT u.*, l.* EXCLUDE (location_id), c.* EXCLUDE (contact_id), g.* EXCLUDE (login_id),
       r.* EXCLUDE (registered_id), d.* EXCLUDE (dob_id),
       (5 - list_count([l.location_id, c.contact_id, g.login_id, r.registered_id, d.dob_id]))::INTEGER AS missing_rows
FROM stored_user u
LEFT JOIN stored_location l ON l.location_id = u.location_id
LEFT JOIN stored_contact c ON c.contact_id = u.contact_id
LEFT JOIN stored_login g ON g.login_id = u.login_id
LEFT JOIN stored_register r ON r.registered_id = u.registered_id
LEFT JOIN stored_date_of_birth d ON d.dob_id = u.dob_id
