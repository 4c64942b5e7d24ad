-- uses: exported_messages
SELECT make_timestamp(sent_at * 1000000)::DATE AS chat_date,
    hour(make_timestamp(sent_at * 1000000))::INT AS chat_hour,
    ifnull(sender, 'unknown') AS msg_type,
    count(*) AS messages,
    count(DISTINCT session_id) AS sessions
FROM exported_messages
WHERE is_newest AND sent_at IS NOT NULL
GROUP BY ALL
