-- uses: recent_scores
SELECT * EXCLUDE (exact_revenue, exact_gp, exact_cm, score), {'value': score} AS predicted_cm
FROM recent_scores
