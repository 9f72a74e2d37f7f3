-- uses: feature_contributions
WITH requests AS (
    SELECT source, id, unnest((SELECT list(model_id) FROM stored_models)) AS model_id
    FROM normalized_requests
)
SELECT
    model_id,
    source,
    id,
    model_id = (SELECT max(model_id) FROM stored_models) AS is_newest,
    intercept + coalesce(sum(contribution), 0) AS margin,
    1 / (1 + exp(-margin)) AS predicted_score,
    (margin > 0)::INTEGER AS predicted_label,
    coalesce(sum(occurrences), 0) AS known_terms,
    count(*) FILTER (occurrences = 0) > 0 AS known_method
FROM requests
JOIN stored_models USING (model_id)
LEFT JOIN feature_contributions USING (model_id, source, id)
GROUP BY model_id, source, id, intercept
