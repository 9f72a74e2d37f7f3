-- uses: judged_predictions
WITH ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM judged_predictions
    WINDOW ascending AS (PARTITION BY run_id ORDER BY y_score)
)
SELECT
    run_id,
    count(*) AS requests,
    count(*) FILTER (outcome = 'tn') AS tn,
    count(*) FILTER (outcome = 'fp') AS fp,
    count(*) FILTER (outcome = 'fn') AS fn,
    count(*) FILTER (outcome = 'tp') AS tp,
    (tp + tn) / requests AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mean_rank * y_true) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
FROM ranked
GROUP BY run_id
