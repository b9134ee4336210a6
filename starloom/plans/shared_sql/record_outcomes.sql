-- What becomes of each response, and of each message in each table.
SELECT target, outcome, count(*) AS records
FROM (
    SELECT 'topic' AS target, coalesce(reject_reason, 'published') AS outcome FROM judged_responses
    UNION ALL
    SELECT table_name, verdict FROM star_rows WHERE verdict <> 'storable'
    UNION ALL
    SELECT table_name, CASE WHEN offer_number = 1 THEN 'stored' ELSE 'duplicate_key' END FROM offers
)
GROUP BY ALL
