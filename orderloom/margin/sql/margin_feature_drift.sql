-- uses: feature_rows
WITH watched AS (
    SELECT is_recent, booked_device, category, payment_mode, state, utm_source, utm_campaign,
        warehouse_code, order_quantity::VARCHAR AS order_quantity
    FROM feature_rows
    WHERE order_date BETWEEN '2000-10-12' AND '2000-12-14'
), bins AS (
    SELECT feature, count(*) FILTER (is_recent) AS now, count(*) FILTER (NOT is_recent) AS earlier
    FROM watched UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE (is_recent))))
    GROUP BY feature, bin
), shares AS (
    SELECT feature, earlier,
        (now + 1) / sum(now + 1) OVER (PARTITION BY feature) AS p,
        (earlier + 1) / sum(earlier + 1) OVER (PARTITION BY feature) AS q
    FROM bins
), features (feature) AS (
    VALUES ('booked_device'), ('category'), ('payment_mode'), ('state'), ('utm_source'),
        ('utm_campaign'), ('warehouse_code'), ('order_quantity')
)
SELECT feature, count(p) AS bins, count(*) FILTER (earlier = 0) AS new_values,
    coalesce(sum((p - q) * ln(p / q)), 0) AS psi
FROM features LEFT JOIN shares USING (feature)
GROUP BY feature
