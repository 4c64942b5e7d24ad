-- uses: exported_sessions
-- An hour's peak falls on its first second or on the start of a session.
WITH spans AS (
    SELECT started_at, ended_at FROM exported_sessions WHERE is_newest AND ended_at > started_at
), moments (second) AS (
    SELECT started_at FROM spans UNION SELECT started_at // 3600 * 3600 FROM spans
), counted AS (
    SELECT make_timestamp(second * 1000000) AS moment,
        count(*) AS open_sessions,
        count(*) FILTER (started_at = second) AS starting
    FROM moments JOIN spans ON started_at <= second AND second < ended_at
    GROUP BY second
)
SELECT moment::DATE AS chat_date, hour(moment)::INT AS chat_hour,
    sum(starting)::BIGINT AS started, max(open_sessions) AS peak_open
FROM counted
GROUP BY ALL
