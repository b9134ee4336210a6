WITH contents AS (
    SELECT table_name, row_key, msg_partition, msg_offset, offer_number,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (msg_timestamp, msg_partition, msg_offset, offer_number)))) AS content
    FROM offers
)
SELECT table_name, row_key, count(*) AS offers, count(DISTINCT offer.content) AS variants,
       count(*) FILTER (offer.content <> winner.content) AS conflicting,
       winner.msg_partition AS first_partition, winner.msg_offset AS first_offset
FROM contents offer JOIN contents winner USING (table_name, row_key)
WHERE winner.offer_number = 1
GROUP BY ALL
HAVING count(*) > 1
