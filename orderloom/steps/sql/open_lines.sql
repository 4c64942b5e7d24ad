SELECT * FROM order_lines
WHERE lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked')
