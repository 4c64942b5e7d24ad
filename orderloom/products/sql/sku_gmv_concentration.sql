WITH skus AS (
    SELECT lower(sku) AS sku, sum(b_gmv)::DECIMAL(28, 2) AS gmv
    FROM order_lines
    WHERE sku IS NOT NULL
    GROUP BY 1
    HAVING gmv > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sku_rank,
        sum(gmv) OVER best_first AS cumulative,
        sum(gmv) OVER () AS overall
    FROM skus
    WINDOW best_first AS (ORDER BY gmv DESC, sku)
)
SELECT sku, sku_rank, gmv, cumulative / overall AS cumulative_share,
    CASE
        WHEN cumulative - gmv < 0.80 * overall THEN 'A'
        WHEN cumulative - gmv < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
