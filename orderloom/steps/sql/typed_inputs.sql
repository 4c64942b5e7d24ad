-- uses: costed_lines
SELECT line_id,
    COLUMNS([
        'order_tax', 'coupoun_discount', 'total', 'shipping_charge', 'cod_charge', 'bulk_discount',
        'b_gmv', 'tax_excl_incl_ship_cod', 'total_cp_actual', 'freight_total'
    ])::DOUBLE,
    order_number AS order_no, postal_code AS pincode
FROM costed_lines
WHERE (costed_lines.order_no IS NULL) = (order_number IS NULL)
    AND (costed_lines.pincode IS NULL) = (postal_code IS NULL)
