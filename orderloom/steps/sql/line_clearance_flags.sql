-- uses: line_clearance_matches
SELECT line_id, sku, if(listed_sku IS NOT NULL, 'True', 'False') AS liquidation_flag
FROM line_clearance_matches
