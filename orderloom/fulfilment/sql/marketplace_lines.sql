-- uses: enriched_lines
SELECT line_id, order_no, sku, order_date, shipped_date, cancellation_date, report_date,
    line_status, b_gmv, sku_type, allocation_mode, utm_source, payment_mode, allocated_vendor_code,
    allocated_vendor_name, mode, ops_spoc_email, liquidation_flag, payment_type
FROM enriched_lines
