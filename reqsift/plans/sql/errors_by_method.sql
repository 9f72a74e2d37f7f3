-- uses: judged_predictions, normalized_requests
SELECT
    run_id,
    coalesce(method, 'UNKNOWN') AS method,
    count(*) FILTER (outcome = 'tn') AS tn,
    count(*) FILTER (outcome = 'fp') AS fp,
    count(*) FILTER (outcome = 'fn') AS fn,
    count(*) FILTER (outcome = 'tp') AS tp,
    fp / nullif(fp + tn, 0) AS false_alarm_rate,
    fn / nullif(fn + tp, 0) AS miss_rate
FROM judged_predictions
LEFT JOIN normalized_requests ON source = 'raw' AND id = row_id
GROUP BY run_id, coalesce(method, 'UNKNOWN')
