-- uses: enriched_lines
-- Sums are in paise, so that an exact half is still one after the division.
WITH largest AS (
    SELECT min(allocated_vendor_name) AS vendor_name,
        sum(paise) AS booked,
        sum(paise) FILTER (is_shipped) AS shipped,
        sum(paise) FILTER (m = 12) AS booked_12,
        sum(paise) FILTER (m = 12 AND is_shipped) AS shipped_12,
        sum(paise) FILTER (m = 11) AS booked_11,
        sum(paise) FILTER (m = 11 AND is_shipped) AS shipped_11,
        sum(paise) FILTER (m = 10) AS booked_10,
        sum(paise) FILTER (m = 10 AND is_shipped) AS shipped_10
    FROM (SELECT *, b_gmv * 100 AS paise, month(order_date) AS m FROM enriched_lines)
    WHERE allocated_vendor_name IS NOT NULL AND order_date BETWEEN '2000-09-01' AND '2000-12-31'
    GROUP BY lower(allocated_vendor_name)
    ORDER BY booked DESC NULLS LAST, vendor_name
    LIMIT 50
), cells AS (
    SELECT row_number() OVER (ORDER BY round(booked / 100) DESC, vendor_name)::INT AS top_seller,
        vendor_name,
        booked_12 / 100 AS dec_booked_gmv,
        shipped_12 / 100 AS dec_shipped_gmv,
        100 * shipped_12 / nullif(booked_12, 0) AS ff_rate_dec,
        booked_11 / 100 AS nov_booked_gmv,
        shipped_11 / 100 AS nov_shipped_gmv,
        100 * shipped_11 / nullif(booked_11, 0) AS ff_rate_nov,
        booked_10 / 100 AS oct_booked_gmv,
        shipped_10 / 100 AS oct_shipped_gmv,
        100 * shipped_10 / nullif(booked_10, 0) AS ff_rate_oct,
        booked / 100 AS total_gmv,
        shipped / 100 AS total_shipped_gmv
    FROM largest
)
SELECT top_seller, vendor_name, coalesce(round(COLUMNS('gmv|rate')), 0)::BIGINT FROM cells
