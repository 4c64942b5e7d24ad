SELECT * FROM order_clicks WHERE len(gclid) > 5
