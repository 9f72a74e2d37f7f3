-- uses: feature_names, normalize_live_requests
WITH cells AS (
    SELECT
        id AS request_id,
        'tfidf__' || term AS feature,
        occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM term_counts
    JOIN tfidf_vocabulary USING (term)
    WHERE source = 'live'
    UNION ALL
    SELECT request_id, 'categorical__method_' || method, 1 FROM normalize_live_requests
),
filled AS (
    SELECT
        request_id,
        list(feature_index ORDER BY feature_index) AS indexes,
        list(weight ORDER BY feature_index) AS weights
    FROM cells
    JOIN feature_names USING (feature)
    GROUP BY request_id
)
SELECT
    request_id,
    (SELECT count(*) FROM feature_names)::INTEGER AS width,
    coalesce(indexes, []) AS indexes,
    coalesce(weights, []) AS weights
FROM normalize_live_requests
LEFT JOIN filled USING (request_id)
