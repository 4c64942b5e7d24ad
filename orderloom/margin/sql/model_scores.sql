-- uses: feature_rows
-- Every feature row with its score under every stored model.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM feature_rows
), numbers AS (
    FROM (
        SELECT row_id, 1.0::DOUBLE AS intercept, COLUMNS([
            'length', 'breadth', 'height', 'weight', 'order_quantity', 'order_tax',
            'coupoun_discount', 'total', 'shipping_charge', 'cod_charge', 'bulk_discount',
            'pincode', 'order_no', 'allocated_vendor_code', 'b_gmv', 'tax_excl_incl_ship_cod',
            'total_cp_actual', 'user_aon', 'gp_pct', 'gp', 'cm'
        ])::DOUBLE
        FROM numbered
    ) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
), texts AS (
    SELECT row_id, feature, feature_value
    FROM numbered UNPIVOT (feature_value FOR feature IN (
        booked_device, sku, sku_type, brand, leaf_category, category, c1_category, payment_mode,
        state, city, utm_source, utm_campaign, utm_medium, warehouse_code
    ))
), terms AS (
    SELECT row_id, model_name, coefficient * number AS amount
    FROM numbers JOIN margin_model USING (feature)
    UNION ALL
    SELECT row_id, model_name, coefficient
    FROM texts JOIN margin_model USING (feature, feature_value)
    UNION ALL
    SELECT row_id, unnest((SELECT list(DISTINCT model_name) FROM margin_model)), 0 FROM numbered
), scores AS (
    SELECT row_id, model_name,
        if(count(amount) = count(*) AND isfinite(sum(amount)), round(sum(amount), 6), NULL) AS score
    FROM terms
    GROUP BY ALL
)
SELECT * EXCLUDE (row_id) FROM numbered JOIN scores USING (row_id)
