-- Every delivery of the topic, timed in UTC, with its value as `document` if that is one JSON object.
SELECT msg_partition, msg_offset, topic, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
       timestamp_type, msg_key, msg_value,
       CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM topic_messages)
