-- uses: evaluation_report
SELECT
    *,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(score, 12) NULLS LAST, metric))::INTEGER
        AS place
FROM (
    SELECT
        run_id,
        unnest(['ACCURACY', 'PRECISION', 'RECALL', 'F1', 'ROC_AUC']) AS metric,
        unnest([accuracy, "precision", recall, f1, roc_auc]) AS score
    FROM evaluation_report
)
