SELECT order_no, strftime(order_booked_date, '%Y-%m-%d %H:%M:%S') AS booked_second FROM order_clicks
