SELECT sku, line_id, length, breadth, height, weight
FROM margin_lines LEFT JOIN sku_dimensions USING (sku)
