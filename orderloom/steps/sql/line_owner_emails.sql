SELECT line_id, allocated_vendor_code, ops_spoc_email
FROM order_lines LEFT JOIN vendor_accounts ON vendor_code = allocated_vendor_code
