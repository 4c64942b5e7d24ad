-- Every order line with its mode, payment type and status classes.
SELECT *,
    CASE
        WHEN lower(allocation_mode) = 'mp'
            AND (lower(utm_source) = 'dealer'
                OR lower(sku_type) IN ('planned inventory sku', 'private label sku'))
            THEN 'MarketPlace SKU'
        WHEN lower(allocation_mode) = 'jit' AND lower(sku_type) = 'marketplace sku' THEN 'JIT/OEM'
        ELSE sku_type
    END || if(lower(utm_source) = 'dealer', ' -Dealer', '') AS mode,
    if(lower(payment_mode) = 'cod', 'cod', 'prepaid') AS payment_type,
    CASE lower(line_status)
        WHEN 'awaiting procurement' THEN 'awaiting procurement'
        WHEN 'packed' THEN 'Packed'
        WHEN 'confirmed' THEN 'Confirmed'
    END AS ageing_status,
    (ageing_status IS NOT NULL OR lower(line_status) IN ('allocated', 'picked')) IS TRUE AS is_open,
    regexp_matches(lower(line_status), 'ship|pick|deliver|^dispatch|rto|return') IS TRUE
        AS is_shipped,
    (lower(line_status) = 'cancelled') IS TRUE AS is_cancelled,
    DATE '2000-12-15' - order_date AS age
FROM order_lines
