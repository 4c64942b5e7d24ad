-- Every margin line with its exact margins, its numbers as integers, and any reason to reject it.
SELECT *,
    order_date BETWEEN '2000-11-13' AND '2000-12-14' AS is_recent,
    return_flag IS DISTINCT FROM 0 AS is_returned,
    tax_excl_incl_ship_cod AS exact_revenue,
    exact_revenue - total_cp_actual AS exact_gp,
    if(is_returned, 0, exact_gp) - freight_total AS exact_cm,
    TRY_CAST(regexp_extract(order_no, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_number,
    TRY_CAST(regexp_extract(pincode, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS postal_code,
    CASE
        WHEN order_date IS NULL THEN 'missing_date'
        WHEN exact_gp IS NULL THEN 'missing_amount'
        WHEN exact_revenue <= 0 THEN 'no_revenue'
        WHEN exact_gp < 0 THEN 'cost_above_revenue'
        WHEN order_no IS NOT NULL AND order_number IS NULL THEN 'bad_order_no'
        WHEN pincode IS NOT NULL AND postal_code IS NULL THEN 'bad_pincode'
    END AS reason
FROM margin_lines
