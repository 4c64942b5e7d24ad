-- uses: current_lines, costed_lines, parsed_clicks, exported_messages
WITH fulfilled AS (
    SELECT TRY_CAST(regexp_extract(order_no, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_number,
        min(order_date) AS order_date, count(*) AS lines,
        sum(b_gmv) AS gmv, sum(b_gmv) FILTER (is_cancelled) AS cancelled_gmv
    FROM current_lines
    GROUP BY order_number
), costed AS (
    SELECT order_number, count(*) AS costed_rows, sum(exact_cm) AS cm
    FROM (SELECT DISTINCT * FROM costed_lines)
    GROUP BY order_number
), booked AS (
    SELECT order_number,
        first(gclid ORDER BY order_booked_date NULLS LAST, gclid) FILTER (len(gclid) > 5)
            AS click_id
    FROM parsed_clicks
    GROUP BY order_number
), mentioned AS (
    SELECT TRY_CAST(digits AS BIGINT) AS order_number, count(DISTINCT session_id) AS sessions
    FROM (
        SELECT session_id, unnest(regexp_extract_all(msgText, '#([0-9]+)', 1)) AS digits
        FROM exported_messages
        WHERE is_newest AND sender = 'user'
    )
    GROUP BY order_number
)
SELECT order_number AS order_no, order_date, ifnull(lines, 0) AS lines,
    gmv::DECIMAL(28, 2) AS gmv, cancelled_gmv::DECIMAL(28, 2) AS cancelled_gmv,
    ifnull(costed_rows, 0) AS costed_lines, cm::DECIMAL(28, 2) AS cm,
    click_id, ifnull(sessions, 0) AS chat_sessions
FROM fulfilled
FULL JOIN costed USING (order_number)
FULL JOIN booked USING (order_number)
LEFT JOIN mentioned USING (order_number)
WHERE order_number IS NOT NULL
