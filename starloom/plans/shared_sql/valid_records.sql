-- The flat records that are published.
SELECT * EXCLUDE (reject_reason) FROM flat_records WHERE reject_reason IS NULL
