-- uses: parsed_clicks
SELECT order_number AS order_no, gclid AS click_id, order_booked_date
FROM parsed_clicks
WHERE len(gclid) > 5 AND order_number IS NOT NULL
