-- uses: judged_predictions, normalized_requests
SELECT
    run_id,
    row_id,
    if(outcome = 'fp', 'false_positive', 'false_negative') AS kind,
    method,
    url,
    body,
    raw_request,
    y_true AS true_label,
    y_pred AS predicted_label,
    y_score AS predicted_score
FROM judged_predictions
LEFT JOIN normalized_requests ON source = 'raw' AND id = row_id
WHERE y_true <> y_pred
