-- uses: largest_vendors
SELECT *, row_number() OVER (ORDER BY round(booked_gmv) DESC, vendor_name)::INT AS top_seller
FROM largest_vendors
