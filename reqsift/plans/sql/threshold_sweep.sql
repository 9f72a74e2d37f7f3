-- uses: judged_predictions
SELECT
    run_id,
    threshold_pct,
    count(*) FILTER (y_true = 0 AND y_score <= threshold_pct / 100) AS tn,
    count(*) FILTER (y_true = 0 AND y_score > threshold_pct / 100) AS fp,
    count(*) FILTER (y_true = 1 AND y_score <= threshold_pct / 100) AS fn,
    count(*) FILTER (y_true = 1 AND y_score > threshold_pct / 100) AS tp,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM judged_predictions)
GROUP BY run_id, threshold_pct
