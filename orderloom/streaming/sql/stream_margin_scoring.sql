-- uses: model_scores
SELECT line_id, order_date, order_no, utm_campaign, score AS predicted_cm
FROM model_scores
WHERE model_name = 'current'
