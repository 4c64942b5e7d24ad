-- uses: classified_lines, costed_lines
WITH fulfilled AS (
    SELECT allocated_vendor_code AS vendor_code,
        sum(b_gmv)::DECIMAL(28, 2) AS booked_gmv,
        sum(b_gmv) FILTER (is_shipped)::DECIMAL(28, 2) AS shipped_gmv,
        sum(b_gmv) FILTER (is_cancelled)::DECIMAL(28, 2) AS cancelled_gmv
    FROM classified_lines
    WHERE age BETWEEN 1 AND 32
    GROUP BY ALL
), earned AS (
    SELECT allocated_vendor_code AS vendor_code,
        count(*) AS costed, count(*) FILTER (is_returned) AS returned, sum(exact_cm) AS cm
    FROM costed_lines
    WHERE is_recent
    GROUP BY ALL
)
SELECT vendor_code, booked_gmv, shipped_gmv, cancelled_gmv,
    coalesce(costed, 0) AS costed_lines,
    coalesce(returned, 0) AS returned_lines,
    cm::DECIMAL(28, 2) AS cm
FROM fulfilled FULL JOIN earned USING (vendor_code)
WHERE vendor_code IS NOT NULL
