-- uses: costed_lines
SELECT line_id, order_no, pincode, order_date, tax_excl_incl_ship_cod, total_cp_actual, reason
FROM costed_lines
WHERE reason IS NOT NULL AND is_recent IS NOT FALSE
