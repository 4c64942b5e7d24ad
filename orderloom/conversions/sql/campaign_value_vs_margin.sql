-- uses: scored_pairs
SELECT conversion_name,
    count(*) AS pairs,
    count(DISTINCT click_id) AS click_count,
    count(*) FILTER (score < 1) AS raised_pairs,
    sum(line_value)::BIGINT AS reported_value,
    sum(exact_revenue)::DECIMAL(28, 2) AS revenue,
    sum(exact_cm)::DECIMAL(28, 2) AS earned_cm,
    sum(line_value - exact_cm)::DECIMAL(28, 2) AS overstatement
FROM scored_pairs
WHERE score IS NOT NULL AND exact_cm IS NOT NULL
GROUP BY conversion_name
