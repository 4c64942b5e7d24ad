-- uses: vendor_months
SELECT * FROM vendor_months ORDER BY spelling DESC, order_month
