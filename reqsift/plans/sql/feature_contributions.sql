-- uses: term_counts
SELECT
    model_id,
    source,
    id,
    feature,
    occurrences,
    coefficient * coalesce(occurrences * idf / nullif(
        sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY model_id, source, id)), 0
    ), 0) AS contribution
FROM term_counts
JOIN model_features ON feature = 'tfidf__' || term
UNION ALL
SELECT model_id, source, id, feature, 0, coefficient
FROM normalized_requests
JOIN model_features ON feature = 'categorical__method_' || method
