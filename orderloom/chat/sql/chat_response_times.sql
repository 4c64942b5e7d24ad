-- uses: exported_messages
WITH replies AS (
    SELECT make_timestamp(reply.sent_at * 1000000)::DATE AS reply_date,
        reply.sender AS responder,
        reply.sent_at - question.sent_at AS wait
    FROM exported_messages reply
    JOIN exported_messages question USING (export_id, session_id)
    WHERE reply.is_newest AND reply.position = question.position + 1
        AND question.sender = 'user' AND reply.sender IN ('bot', 'agent')
)
SELECT reply_date, responder,
    count(*) AS replies,
    list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS median_seconds,
    list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90_seconds,
    max(wait) AS max_seconds
FROM replies
WHERE wait >= 0
GROUP BY reply_date, responder
