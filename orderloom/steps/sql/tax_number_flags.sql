SELECT line_id, order_check_gstin, (order_check_gstin = 'YES') IS TRUE AS has_tax_number
FROM margin_lines
