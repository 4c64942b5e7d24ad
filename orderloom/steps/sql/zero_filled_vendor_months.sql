-- uses: vendor_window_totals, vendor_month_columns
SELECT vendor_name, coalesce(COLUMNS('gmv'), 0)
FROM vendor_month_columns
JOIN (SELECT vendor_name FROM vendor_window_totals) ON name = lower(vendor_name)
