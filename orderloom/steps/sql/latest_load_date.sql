SELECT max(report_date) AS report_date FROM order_lines
