SELECT * REPLACE (
    nullif(order_no, '') AS order_no,
    nullif(sku, '') AS sku,
    nullif(line_status, '') AS line_status,
    nullif(sku_type, '') AS sku_type,
    nullif(allocation_mode, '') AS allocation_mode,
    nullif(utm_source, '') AS utm_source,
    nullif(payment_mode, '') AS payment_mode,
    nullif(allocated_vendor_name, '') AS allocated_vendor_name
)
FROM order_lines
