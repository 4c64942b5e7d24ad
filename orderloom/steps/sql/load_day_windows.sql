SELECT line_id, order_date, report_date - 32 AS first_day, report_date - 1 AS last_day
FROM order_lines
