-- uses: tfidf_vocabulary
SELECT (row_number() OVER (ORDER BY block DESC, feature) - 1)::INTEGER AS feature_index, *
FROM (
    SELECT 'tfidf__' || term AS feature, 'tfidf' AS block FROM tfidf_vocabulary
    UNION
    SELECT 'categorical__method_' || method, 'categorical' FROM labelled_requests
)
