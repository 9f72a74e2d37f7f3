-- uses: newest_model_scores, live_request_times
SELECT
    date_trunc('hour', happened_at)::TIMESTAMP AS hour_start,
    host,
    count(*) AS requests,
    sum(predicted_label)::BIGINT AS flagged,
    avg(predicted_label) AS flagged_share,
    avg(predicted_score) AS mean_score
FROM newest_model_scores
JOIN live_request_times USING (request_id)
GROUP BY hour_start, host
