-- uses: labelled_requests, stored_model_scores
WITH ranked AS (
    SELECT
        model_id,
        true_label,
        predicted_label,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM labelled_requests
    JOIN stored_model_scores ON source = 'raw' AND id = row_id
    WINDOW ascending AS (PARTITION BY model_id ORDER BY round(predicted_score, 9))
)
SELECT
    model_id,
    count(true_label) AS requests,
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS tp,
    (tp + tn) / greatest(requests, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mean_rank * true_label) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
FROM stored_models
LEFT JOIN ranked USING (model_id)
GROUP BY model_id
