-- uses: stored_model_scores
SELECT id AS request_id, model_id, predicted_score, predicted_label
FROM stored_model_scores
WHERE source = 'live' AND is_newest
