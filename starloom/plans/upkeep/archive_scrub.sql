-- Payloads are searched as hex digits, because they need not be UTF-8. The three names are uuid, user_id and login_id.
WITH records AS (
    SELECT 'responses' AS archive_name, response_id, NULL::BIGINT AS msg_partition, NULL::BIGINT AS msg_offset,
           encode(body) AS payload
    FROM api_responses
    UNION ALL
    SELECT 'messages', NULL, msg_partition, msg_offset, msg_value FROM topic_messages
), mentions AS (
    SELECT payload,
           unnest(regexp_extract_all(
               regexp_replace(hex(payload), '..', '\0 ', 'g'),
               '22 (?:75 75|75 73 65 72 5F|6C 6F 67 69 6E 5F) 69 64 22 (?:(?:20|09|0A|0D) )*3A (?:(?:20|09|0A|0D) )*'
               || '(22 (?:5C .. |.. )*?22 )', 1)) AS literal
    FROM records
)
SELECT * EXCLUDE (payload), octet_length(payload) AS payload_bytes
FROM records
ANTI JOIN (
    SELECT payload FROM mentions
    WHERE encode(TRY_CAST(TRY(decode(unhex(replace(literal, ' ', '')))) AS JSON) ->> '$')
          IN (SELECT msg_key FROM topic_messages WHERE msg_value IS NULL)
) USING (payload)
