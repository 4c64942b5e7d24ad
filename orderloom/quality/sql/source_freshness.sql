WITH dated (source, day) AS (
    SELECT 'order_lines', report_date FROM order_lines
    UNION ALL SELECT 'liquidation', report_date FROM liquidation
    UNION ALL SELECT 'margin_lines', order_date FROM margin_lines
    UNION ALL SELECT 'order_clicks', order_booked_date::DATE FROM order_clicks
), sources (source) AS (
    VALUES ('order_lines'), ('liquidation'), ('margin_lines'), ('order_clicks')
)
SELECT source,
    max(day) AS latest_date,
    (DATE '2000-12-14' - max(day))::INT AS days_behind,
    count(*) FILTER (day = '2000-12-14') AS rows_yesterday,
    count(dated.source) - count(day) AS undated_rows,
    (32 - count(DISTINCT day) FILTER (day BETWEEN '2000-11-13' AND '2000-12-14'))::INT
        AS missing_days
FROM sources LEFT JOIN dated USING (source)
GROUP BY source
