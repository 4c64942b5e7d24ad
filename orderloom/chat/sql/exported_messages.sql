-- uses: exported_sessions
-- Every element of every conversation.
SELECT *,
    json_extract_string(message, '$.msgText') AS msgText,
    json_extract_string(message, '$.msgType') AS msgType,
    json_extract_string(message, '$.createdAt') AS createdAt,
    lower(msgType) AS sender,
    TRY_CAST(regexp_extract(createdAt, '^[0-9]{1,10}$') AS BIGINT) AS sent_at
FROM (
    SELECT export_id, session_id, is_newest,
        unnest(range(len(conversation)))::INT AS position,
        unnest(conversation) AS message
    FROM exported_sessions
)
