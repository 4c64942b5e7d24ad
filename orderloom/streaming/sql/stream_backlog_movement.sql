-- uses: enriched_lines
SELECT movement_date,
    sum(b_gmv) FILTER (kind = 'order_date')::DECIMAL(28, 2) AS received,
    sum(b_gmv) FILTER (kind = 'shipped_date')::DECIMAL(28, 2) AS shipped,
    sum(b_gmv) FILTER (kind = 'cancellation_date')::DECIMAL(28, 2) AS cancelled
FROM enriched_lines
UNPIVOT (movement_date FOR kind IN (order_date, shipped_date, cancellation_date))
GROUP BY movement_date
