-- uses: pendency_summary, pendency_ageing, owner_monthly_rates, top_vendor_scorecard
WITH cells (report, row_key, metric, top_seller, amount) AS (
    SELECT 'pendency_summary', 'all', metric, NULL::INT, amount
    FROM pendency_summary UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pendency_ageing', status, metric, NULL, amount
    FROM pendency_ageing UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS('days|pending')))
    UNION ALL
    SELECT 'owner_monthly_rates', spoc, metric, NULL, amount
    FROM owner_monthly_rates UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS('rate')))
    UNION ALL
    SELECT 'top_vendor_scorecard', vendor_name, metric, top_seller, amount
    FROM top_vendor_scorecard UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS('gmv|rate')))
)
SELECT report, row_key, metric, top_seller,
    CASE
        WHEN metric NOT LIKE '%rate%' THEN format('₹{:,}', whole)
        WHEN metric = 'dec_shipped_rate' OR metric LIKE 'ff%' THEN format('{:,}%', whole)
        ELSE whole || '%'
    END AS display_value,
    (SELECT max(report_date) FROM order_lines) AS report_date
FROM (SELECT *, round_even(amount, 0)::BIGINT AS whole FROM cells)
