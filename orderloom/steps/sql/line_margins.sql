-- uses: costed_lines
SELECT line_id, exact_gp / nullif(exact_revenue, 0) AS gp_pct,
    exact_gp::DOUBLE AS gp, exact_cm::DOUBLE AS cm
FROM costed_lines
