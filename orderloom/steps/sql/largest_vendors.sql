-- uses: vendor_window_totals
SELECT * FROM vendor_window_totals ORDER BY booked_gmv DESC NULLS LAST, vendor_name LIMIT 50
