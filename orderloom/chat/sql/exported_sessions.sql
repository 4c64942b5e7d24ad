-- uses: export_documents
-- The last value of each key in each file, and whether it is the session's newest version.
WITH entries AS (
    SELECT export_id, exported_at, entry.key AS session_id, entry.value AS session
    FROM export_documents, json_each(chat_data) entry
    QUALIFY row_number() OVER (PARTITION BY export_id, entry.key ORDER BY entry.id DESC) = 1
)
SELECT *,
    json_extract_string(session, '$.createdAt') AS createdAt,
    json_extract_string(session, '$.sessionStartTime') AS sessionStartTime,
    json_extract_string(session, '$.sessionEndTime') AS sessionEndTime,
    TRY_CAST(regexp_extract(sessionStartTime, '^[0-9]{1,10}$') AS BIGINT) AS started_at,
    TRY_CAST(regexp_extract(sessionEndTime, '^[0-9]{1,10}$') AS BIGINT) AS ended_at,
    if(json_type(session, '$.conversation') = 'ARRAY',
        json_extract(session, '$.conversation[*]'), NULL) AS conversation,
    row_number() OVER (PARTITION BY session_id ORDER BY exported_at DESC, export_id DESC) = 1
        AS is_newest
FROM entries
