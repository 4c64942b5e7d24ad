-- uses: parsed_clicks
SELECT order_no, order_number FROM parsed_clicks
