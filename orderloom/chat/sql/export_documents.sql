-- Each export as JSON, and its chatData if that is an object.
SELECT export_id, exported_at, TRY_CAST(body AS JSON) AS document,
    if(json_type(document, '$.chatData') = 'OBJECT', json_extract(document, '$.chatData'), NULL)
        AS chat_data
FROM chat_exports
