-- uses: stored_model_scores
SELECT model_id, id AS request_id, predicted_score, predicted_label
FROM stored_model_scores
WHERE source = 'live'
