WITH sold AS (
    SELECT lower(sku) AS product, leaf_category
    FROM margin_lines
    WHERE sku IS NOT NULL
    GROUP BY product, leaf_category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product ORDER BY count(leaf_category) DESC, leaf_category
    )
), recorded AS (
    SELECT product, leaf_category,
        min(length) FILTER (length > 0 AND isfinite(length)) AS l,
        min(breadth) FILTER (breadth > 0 AND isfinite(breadth)) AS b,
        min(height) FILTER (height > 0 AND isfinite(height)) AS h,
        min(weight) FILTER (weight > 0 AND isfinite(weight)) AS w,
        count(sku) AS dimension_rows,
        leaf_category IS NOT NULL AS named
    FROM sold LEFT JOIN sku_dimensions ON lower(sku) = product
    GROUP BY product, leaf_category
)
SELECT product AS sku, leaf_category,
    coalesce(l, quantile_disc(l, 0.5) FILTER (named) OVER leaf, quantile_disc(l, 0.5) OVER ())
        AS length,
    coalesce(b, quantile_disc(b, 0.5) FILTER (named) OVER leaf, quantile_disc(b, 0.5) OVER ())
        AS breadth,
    coalesce(h, quantile_disc(h, 0.5) FILTER (named) OVER leaf, quantile_disc(h, 0.5) OVER ())
        AS height,
    coalesce(w, quantile_disc(w, 0.5) FILTER (named) OVER leaf, quantile_disc(w, 0.5) OVER ())
        AS weight,
    dimension_rows,
    (4 - list_count([l, b, h, w]))::INT AS missing_measures
FROM recorded
WINDOW leaf AS (PARTITION BY leaf_category)
