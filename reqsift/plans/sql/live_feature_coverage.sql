-- uses: stored_model_scores, live_request_times
WITH sizes AS (
    SELECT source, id, sum(occurrences) AS terms FROM term_counts GROUP BY source, id
)
SELECT
    model_id,
    happened_at::DATE AS request_day,
    count(*) AS requests,
    count(*) FILTER (NOT known_method) AS unseen_method,
    count(*) FILTER (known_terms = 0) AS no_known_term,
    sum(known_terms) / sum(terms) AS known_share
FROM stored_model_scores
JOIN live_request_times ON source = 'live' AND id = request_id
LEFT JOIN sizes USING (source, id)
GROUP BY model_id, request_day
