-- uses: model_scores
-- The last 32 days under the current model.
SELECT * EXCLUDE (model_name, is_recent)
FROM model_scores
WHERE model_name = 'current' AND is_recent
