WITH listed AS (
    SELECT DISTINCT lower(sku) AS sku, report_date,
        dense_rank() OVER (ORDER BY report_date) AS snapshot
    FROM liquidation
    WHERE report_date IS NOT NULL
), marked AS (
    SELECT *, lag(snapshot) OVER (PARTITION BY sku ORDER BY snapshot)
        IS DISTINCT FROM snapshot - 1 AS starts_spell
    FROM listed
    WHERE sku IS NOT NULL
)
SELECT sku, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS snapshots,
    max(report_date) = (SELECT max(report_date) FROM liquidation) AS is_current
FROM (SELECT *, count_if(starts_spell) OVER (PARTITION BY sku ORDER BY snapshot) AS n FROM marked)
GROUP BY sku, n
