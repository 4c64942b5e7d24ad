SELECT line_id, sku_type, sku_type || ' -Dealer' AS dealer_label FROM order_lines
