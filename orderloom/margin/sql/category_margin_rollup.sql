-- uses: feature_rows
SELECT (3 - grouping(c1_category) - grouping(category) - grouping(leaf_category))::INT AS depth,
    c1_category, category, leaf_category,
    count(*) AS lines,
    count(DISTINCT order_no) AS order_count,
    sum(exact_revenue)::DECIMAL(28, 2) AS revenue,
    sum(exact_gp)::DECIMAL(28, 2) AS gp,
    sum(exact_cm)::DECIMAL(28, 2) AS cm,
    sum(exact_gp) / sum(exact_revenue) AS gp_pct
FROM feature_rows
WHERE is_recent
GROUP BY ROLLUP (c1_category, category, leaf_category)
