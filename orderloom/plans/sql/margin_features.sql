-- uses: feature_rows
SELECT * EXCLUDE (line_id, is_recent, exact_revenue, exact_gp, exact_cm)
FROM feature_rows
WHERE is_recent
