-- uses: exported_messages
SELECT export_id, session_id, position, msgType FROM exported_messages
