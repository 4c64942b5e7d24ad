-- uses: cleaned_lines
-- The model input for all dates, followed by the columns that only reports use.
SELECT length, breadth, height, weight, order_date, booked_device, order_quantity,
    COLUMNS(['order_tax', 'coupoun_discount', 'total'])::DOUBLE,
    sku, sku_type, brand, leaf_category, category, c1_category, payment_mode,
    line_status AS state, city, utm_source,
    COLUMNS(['shipping_charge', 'cod_charge', 'bulk_discount'])::DOUBLE,
    utm_campaign, utm_medium, postal_code AS pincode, order_number AS order_no,
    allocated_vendor_code, warehouse_code,
    (order_check_gstin = 'YES') IS TRUE AS order_check_gstin,
    COLUMNS(['b_gmv', 'tax_excl_incl_ship_cod', 'total_cp_actual'])::DOUBLE,
    user_aon, exact_gp / exact_revenue AS gp_pct, exact_gp::DOUBLE AS gp, exact_cm::DOUBLE AS cm,
    line_id, is_recent, exact_revenue, exact_gp, exact_cm
FROM cleaned_lines
WHERE reason IS NULL
