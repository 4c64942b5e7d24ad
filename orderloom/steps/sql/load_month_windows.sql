SELECT line_id, order_date,
    (date_trunc('month', report_date) - INTERVAL 3 MONTHS)::DATE AS first_day,
    last_day(report_date) AS last_day
FROM order_lines
