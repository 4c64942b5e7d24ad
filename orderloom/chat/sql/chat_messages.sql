-- uses: exported_messages
SELECT export_id, session_id, position, msgText, msgType, createdAt FROM exported_messages
