-- uses: exported_messages, current_lines
WITH mentions AS (
    SELECT session_id, unnest(regexp_extract_all(msgText, '#([0-9]+)', 1)) AS order_no
    FROM exported_messages
    WHERE is_newest AND sender = 'user'
)
SELECT order_no, sessions,
    count(*) AS open_lines,
    sum(b_gmv)::DECIMAL(28, 2) AS open_gmv,
    min(order_date) AS first_order_date
FROM (SELECT order_no, count(DISTINCT session_id) AS sessions FROM mentions GROUP BY order_no)
JOIN current_lines USING (order_no)
WHERE is_open
GROUP BY ALL
