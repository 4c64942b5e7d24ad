SELECT line_id, order_date, b_gmv
FROM order_lines
WHERE order_date BETWEEN '2000-09-01' AND '2000-12-31'
