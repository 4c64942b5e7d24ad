-- uses: recent_scores
SELECT utm_campaign, score AS predicted_cm, order_no FROM recent_scores
