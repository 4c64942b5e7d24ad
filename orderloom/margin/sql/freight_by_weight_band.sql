WITH weighed AS (
    SELECT *, if(order_quantity > 0, round(unit_kg * order_quantity, 3), NULL) AS kg
    FROM margin_lines
    LEFT JOIN (
        SELECT sku, min(weight) FILTER (weight > 0 AND isfinite(weight)) AS unit_kg
        FROM sku_dimensions
        GROUP BY sku
    ) USING (sku)
    WHERE freight_total IS NOT NULL
)
SELECT ifnull(warehouse_code, 'unknown') AS warehouse_code,
    CASE
        WHEN kg IS NULL THEN 'unknown'
        WHEN kg <= 1 THEN 'light'
        WHEN kg <= 5 THEN 'medium'
        WHEN kg <= 20 THEN 'heavy'
        ELSE 'bulk'
    END AS weight_band,
    count(*) AS lines,
    sum(freight_total)::DECIMAL(28, 2) AS freight,
    coalesce(sum(shipping_charge), 0)::DECIMAL(28, 2) AS shipping_charged,
    sum(freight_total) / nullif(sum(kg), 0) AS freight_per_kg
FROM weighed
GROUP BY ALL
