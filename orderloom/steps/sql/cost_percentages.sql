SELECT line_id,
    round(10000 * total_cp_actual / nullif(100 * tax_excl_incl_ship_cod, 0))::BIGINT AS cost_percent
FROM margin_lines
