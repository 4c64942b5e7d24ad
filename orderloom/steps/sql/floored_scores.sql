-- uses: recent_scores
SELECT line_id, floor(score)::BIGINT AS score_floor FROM recent_scores
