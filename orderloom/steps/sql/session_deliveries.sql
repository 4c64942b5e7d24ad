-- uses: exported_sessions
SELECT export_id, exported_at, session_id FROM exported_sessions
