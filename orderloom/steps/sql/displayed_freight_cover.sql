SELECT line_id, cover || '%' AS plain, format('{:,}%', cover) AS grouped
FROM (
    SELECT line_id,
        round(10000 * tax_excl_incl_ship_cod / nullif(100 * freight_total, 0))::BIGINT AS cover
    FROM margin_lines
)
