WITH RECURSIVE uses AS (
    SELECT DISTINCT allocated_vendor_code AS code,
        nullif(lower(trim(allocated_vendor_name, ' ')), '') AS name
    FROM order_lines
    WHERE allocated_vendor_code IS NOT NULL
), reachable (code, other) AS (
    SELECT code, code FROM uses
    UNION
    SELECT reachable.code, sharer.code
    FROM reachable
    JOIN uses ON uses.code = reachable.other
    JOIN uses sharer ON sharer.name = uses.name
)
SELECT reachable.code AS vendor_code,
    min(other) AS group_code,
    count(DISTINCT other) AS group_codes,
    count(DISTINCT name) AS group_names
FROM reachable JOIN uses ON uses.code = reachable.other
GROUP BY reachable.code
