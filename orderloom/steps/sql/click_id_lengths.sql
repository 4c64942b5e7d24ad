SELECT len(gclid)::INT AS characters, count(*) AS order_rows FROM order_clicks GROUP BY ALL
