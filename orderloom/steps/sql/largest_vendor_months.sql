-- uses: vendor_months, largest_vendors
SELECT vendor_months.*, vendor_name
FROM vendor_months JOIN largest_vendors ON lower(spelling) = lower(vendor_name)
