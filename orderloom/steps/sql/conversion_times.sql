-- uses: parsed_clicks
SELECT order_no, conversion_time FROM parsed_clicks
