-- Each valid record as the bytes of its message.
SELECT response_id AS source_id,
       encode(to_json(struct_pack(*COLUMNS(* EXCLUDE (response_id))))::VARCHAR) AS msg_value
FROM valid_records
