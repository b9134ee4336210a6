SELECT u.user_id, u.gender, u.nationality,
       l.street, l.city, l.state, l.country, l.postcode, l.coordinates_latitude, l.coordinates_longitude,
       c.phone, c.cell, c.email, g.username, g.password, g.salt, g.md5, g.sha1, g.sha256,
       r.registered_date, r.years_since_registration, d.dob, d.age
FROM (SELECT DISTINCT ON (user_id) * FROM measured_records WHERE fits_user ORDER BY response_id) u
LEFT JOIN (SELECT DISTINCT ON (location_id) * FROM measured_records WHERE fits_location ORDER BY response_id) l
       ON l.location_id = u.location_id
LEFT JOIN (SELECT DISTINCT ON (contact_id) * FROM measured_records WHERE fits_contact ORDER BY response_id) c
       ON c.contact_id = u.contact_id
LEFT JOIN (SELECT DISTINCT ON (login_id) * FROM measured_records WHERE fits_login ORDER BY response_id) g
       ON g.login_id = u.login_id
LEFT JOIN (SELECT DISTINCT ON (registered_id) * FROM measured_records ORDER BY response_id) r
       ON r.registered_id = u.registered_id
LEFT JOIN (SELECT DISTINCT ON (dob_id) * FROM measured_records ORDER BY response_id) d
       ON d.dob_id = u.dob_id
