WITH fulfilment AS (
    SELECT line_id, count(*) AS n, sum(b_gmv)::DECIMAL(28, 2) AS gmv
    FROM order_lines
    WHERE order_date BETWEEN '2000-11-13' AND '2000-12-14'
    GROUP BY line_id
), margin AS (
    SELECT line_id, count(*) AS n, sum(b_gmv)::DECIMAL(28, 2) AS gmv
    FROM margin_lines
    WHERE order_date BETWEEN '2000-11-13' AND '2000-12-14'
    GROUP BY line_id
)
SELECT line_id,
    CASE
        WHEN margin.n IS NULL THEN 'only_fulfilment'
        WHEN fulfilment.n IS NULL THEN 'only_margin'
        WHEN fulfilment.n > 1 OR margin.n > 1 THEN 'repeated'
        WHEN fulfilment.gmv IS DISTINCT FROM margin.gmv THEN 'gmv_differs'
    END AS finding,
    coalesce(fulfilment.n, 0) AS fulfilment_rows,
    coalesce(margin.n, 0) AS margin_rows,
    fulfilment.gmv AS fulfilment_gmv,
    margin.gmv AS margin_gmv
FROM fulfilment FULL JOIN margin USING (line_id)
WHERE finding IS NOT NULL
