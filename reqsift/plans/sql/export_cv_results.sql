-- uses: cv_summary
WITH figures AS (
    SELECT search_id, c_value, subset, metric, 'split' || fold AS statistic, score AS figure
    FROM fold_scores
    WHERE isfinite(score)
    UNION ALL
    SELECT
        search_id,
        c_value,
        subset,
        metric,
        unnest(['mean', 'std', 'rank']),
        unnest([mean_score, std_score, rank_score])
    FROM cv_summary
)
SELECT * EXCLUDE (rank_train_accuracy, rank_train_f1, rank_train_roc_auc) REPLACE (
    rank_test_accuracy::INTEGER AS rank_test_accuracy,
    rank_test_f1::INTEGER AS rank_test_f1,
    rank_test_roc_auc::INTEGER AS rank_test_roc_auc
)
FROM figures PIVOT (
    max(figure) FOR
        statistic IN ('split0', 'split1', 'split2', 'split3', 'split4', 'mean', 'std', 'rank')
        subset IN ('test', 'train')
        metric IN ('accuracy', 'f1', 'roc_auc')
)
