WITH checked AS (
    SELECT b_gmv,
        order_date IS NULL AS missing_order_date,
        (order_date > '2000-12-15') IS TRUE AS future_order_date,
        (b_gmv >= 0) IS NOT TRUE AS bad_amount,
        (shipped_date < order_date) IS TRUE AS shipped_before_ordered,
        shipped_date IS NOT NULL AND cancellation_date IS NOT NULL AS shipped_and_cancelled,
        allocated_vendor_code IS NOT NULL
            AND NOT EXISTS (FROM vendor_accounts WHERE vendor_code = allocated_vendor_code)
            AS unknown_vendor,
        count(*) OVER (PARTITION BY line_id) > 1 AS repeated_line
    FROM order_lines
), verdicts AS (
    UNPIVOT (SELECT *, list_max([*COLUMNS(* EXCLUDE (b_gmv))]) = false AS clean FROM checked)
    ON COLUMNS(* EXCLUDE (b_gmv)) INTO NAME rule VALUE applies
), rules (rule) AS (
    VALUES ('missing_order_date'), ('future_order_date'), ('bad_amount'),
        ('shipped_before_ordered'), ('shipped_and_cancelled'), ('unknown_vendor'),
        ('repeated_line'), ('clean')
)
SELECT rule,
    count(*) FILTER (applies) AS row_count,
    coalesce(sum(b_gmv) FILTER (applies), 0)::DECIMAL(28, 2) AS gmv
FROM rules LEFT JOIN verdicts USING (rule)
GROUP BY rule
