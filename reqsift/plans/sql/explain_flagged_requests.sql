-- uses: newest_model_scores
SELECT
    request_id,
    (row_number() OVER strongest_first)::INTEGER AS place,
    feature,
    contribution,
    predicted_score
FROM newest_model_scores AS scores
JOIN feature_contributions AS parts
    ON parts.model_id = scores.model_id AND source = 'live' AND id = request_id
WHERE predicted_label = 1 AND contribution > 0
WINDOW strongest_first AS (PARTITION BY request_id ORDER BY round(contribution, 9) DESC, feature)
QUALIFY place <= 3
