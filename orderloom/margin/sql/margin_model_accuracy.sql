-- uses: model_scores
SELECT model_name, c1_category,
    count(*) AS lines,
    count(score - cm) AS compared_lines,
    avg(score - cm) AS mean_error,
    avg(abs(score - cm)) AS mae,
    sqrt(avg((score - cm) ^ 2)) AS rmse
FROM model_scores
WHERE is_recent
GROUP BY ALL
