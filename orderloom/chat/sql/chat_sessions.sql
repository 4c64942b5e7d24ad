-- uses: exported_sessions
SELECT export_id, session_id, createdAt, sessionStartTime, sessionEndTime FROM exported_sessions
