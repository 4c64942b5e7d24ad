-- uses: exported_messages
SELECT DISTINCT session_id, position, msgText, msgType, createdAt FROM exported_messages
