SELECT * EXCLUDE (document) FROM deliveries
