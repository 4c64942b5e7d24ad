-- uses: costed_lines
SELECT line_id, tax_excl_incl_ship_cod, total_cp_actual
FROM costed_lines
WHERE exact_revenue > 0 AND exact_gp >= 0
