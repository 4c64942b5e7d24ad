-- uses: current_lines
SELECT * EXCLUDE (mode, payment_type, ageing_status, is_open, is_shipped, is_cancelled, age)
FROM current_lines
