-- uses: costed_lines
-- Every margin line, once per row of its SKU's dimensions, with defaults and tags filled in.
SELECT * REPLACE (
    ifnull(length, 0) AS length,
    ifnull(breadth, 0) AS breadth,
    ifnull(height, 0) AS height,
    ifnull(weight, 0) AS weight,
    ifnull(booked_device, 'android') AS booked_device,
    ifnull(sku_type, 'MarketPlace SKU') AS sku_type,
    ifnull(brand, 'lazer') AS brand,
    ifnull(leaf_category, 'Air Cooler') AS leaf_category,
    ifnull(category, 'Appliances') AS category,
    ifnull(c1_category, 'Furniture') AS c1_category,
    ifnull(allocated_vendor_code, 0) AS allocated_vendor_code,
    ifnull(warehouse_code, 'unknown') AS warehouse_code,
    if(len(utm_source) >= 4, utm_source, 'unknown') AS utm_source,
    if(len(utm_campaign) >= 4, utm_campaign, 'unknown') AS utm_campaign,
    if(len(utm_medium) >= 4, utm_medium, 'unknown') AS utm_medium
)
FROM costed_lines LEFT JOIN sku_dimensions USING (sku)
