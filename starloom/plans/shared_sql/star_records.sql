-- The deliveries in the types that the warehouse stores.
SELECT * REPLACE (registered_date::DATE AS registered_date, dob::DATE AS dob) FROM timed_deliveries
