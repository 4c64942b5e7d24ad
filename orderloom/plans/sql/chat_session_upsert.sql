-- uses: exported_sessions
SELECT session_id, export_id, createdAt, sessionStartTime, sessionEndTime,
    coalesce(len(conversation), 0) AS messages
FROM exported_sessions
WHERE is_newest
