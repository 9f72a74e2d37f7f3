-- uses: cv_summary
SELECT
    search_id,
    c_value AS best_c,
    mean_score AS mean_roc_auc,
    (count(*) OVER (PARTITION BY search_id))::INTEGER AS candidates
FROM cv_summary
WHERE subset = 'test' AND metric = 'roc_auc'
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY rank_score, c_value) = 1
