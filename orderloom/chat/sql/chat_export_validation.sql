-- uses: export_documents, exported_sessions, exported_messages
WITH parts AS (
    SELECT export_id, 'session' AS kind,
        3 - len(list_intersect(coalesce(json_keys(session), []),
                ['createdAt', 'sessionStartTime', 'sessionEndTime']))
            + (conversation IS NULL)::INT AS missing
    FROM exported_sessions
    UNION ALL
    SELECT export_id, 'message',
        3 - len(list_intersect(coalesce(json_keys(message), []),
                ['msgText', 'msgType', 'createdAt']))
    FROM exported_messages
    UNION ALL
    SELECT export_id, 'file', 0 FROM export_documents WHERE chat_data IS NOT NULL
), counts AS (
    SELECT export_id,
        count(*) FILTER (kind = 'session') AS sessions,
        count(*) FILTER (kind = 'message') AS messages,
        sum(missing)::BIGINT AS missing_members
    FROM parts
    GROUP BY export_id
)
SELECT export_id,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN chat_data IS NULL THEN 'no_chat_data'
        WHEN missing_members > 0 THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    sessions, messages, missing_members
FROM export_documents LEFT JOIN counts USING (export_id)
