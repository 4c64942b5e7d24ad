SELECT line_id, allocated_vendor_code, allocated_vendor_name
FROM order_lines
WHERE allocated_vendor_name IS NOT NULL
