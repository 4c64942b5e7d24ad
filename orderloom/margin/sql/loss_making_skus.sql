-- uses: costed_lines
SELECT c1_category,
    row_number() OVER (PARTITION BY c1_category ORDER BY sum(exact_cm), sku)::INT AS loss_rank,
    sku,
    sum(exact_cm)::DECIMAL(28, 2) AS cm,
    count(*) AS lines,
    count(*) FILTER (exact_gp < 0) AS below_cost_lines,
    count(*) FILTER (is_returned) AS returned_lines
FROM costed_lines
WHERE sku IS NOT NULL AND exact_gp IS NOT NULL AND freight_total IS NOT NULL
GROUP BY c1_category, sku
HAVING sum(exact_cm) < 0
QUALIFY loss_rank <= 10
