-- uses: newest_model_scores, normalize_live_requests
SELECT
    split_part(url, '?', 1) AS path,
    count(*) AS requests,
    sum(predicted_label)::BIGINT AS flagged,
    avg(predicted_label) AS flagged_share,
    max(predicted_score) AS max_score
FROM newest_model_scores
JOIN normalize_live_requests USING (request_id)
GROUP BY path
HAVING flagged > 0
