-- uses: costed_lines
SELECT category,
    CASE WHEN in_force.day IS NULL THEN 'unknown' WHEN listed.sku IS NULL THEN 'off' ELSE 'on' END
        AS clearance,
    count(*) AS lines,
    sum(exact_revenue)::DECIMAL(28, 2) AS revenue,
    sum(exact_gp)::DECIMAL(28, 2) AS gp,
    sum(exact_gp) / nullif(sum(exact_revenue), 0) AS gp_pct
FROM costed_lines line
ASOF LEFT JOIN (SELECT DISTINCT report_date AS day FROM liquidation) in_force
    ON line.order_date >= in_force.day
LEFT JOIN (SELECT DISTINCT lower(sku) AS sku, report_date FROM liquidation) listed
    ON listed.sku = lower(line.sku) AND listed.report_date = in_force.day
WHERE order_date IS NOT NULL AND exact_gp IS NOT NULL
GROUP BY ALL
