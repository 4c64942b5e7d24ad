-- uses: exported_sessions, exported_messages
SELECT export_id, session_id, msgText, msgType, opening.createdAt
FROM exported_sessions
LEFT JOIN (FROM exported_messages WHERE position = 0) opening USING (export_id, session_id)
