-- uses: exported_sessions, exported_messages
WITH marked AS (
    SELECT *, min(position) FILTER (sender = 'user') OVER (PARTITION BY session_id) AS question
    FROM exported_messages
    WHERE is_newest
), mix AS (
    SELECT session_id,
        count(*) AS messages,
        count(*) FILTER (sender = 'user') AS user_messages,
        count(*) FILTER (sender = 'bot') AS bot_messages,
        count(*) FILTER (sender = 'agent') AS agent_messages,
        first(sent_at ORDER BY position) FILTER (sender = 'agent' AND position > question)
            - first(sent_at) FILTER (position = question) AS wait
    FROM marked
    GROUP BY session_id
)
SELECT session_id,
    if(ended_at >= started_at, ended_at - started_at, NULL) AS duration_seconds,
    coalesce(COLUMNS('messages$'), 0),
    if(wait >= 0, wait, NULL) AS agent_wait_seconds
FROM exported_sessions LEFT JOIN mix USING (session_id)
WHERE is_newest
