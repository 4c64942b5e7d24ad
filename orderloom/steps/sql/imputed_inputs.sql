-- uses: cleaned_lines
SELECT line_id, length, breadth, height, weight, booked_device, sku_type, brand, leaf_category,
    category, c1_category, allocated_vendor_code, warehouse_code
FROM cleaned_lines
