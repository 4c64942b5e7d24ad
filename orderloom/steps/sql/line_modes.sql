-- uses: classified_lines
SELECT line_id, utm_source, sku_type, allocation_mode, mode FROM classified_lines
