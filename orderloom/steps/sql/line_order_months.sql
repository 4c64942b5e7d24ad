SELECT line_id, order_date, month(order_date)::INT AS order_month FROM order_lines
