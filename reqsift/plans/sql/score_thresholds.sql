-- uses: judged_predictions
SELECT
    run_id,
    y_score AS threshold,
    (sum(sum(1 - y_true)) OVER descending)::BIGINT AS fp,
    (sum(sum(y_true)) OVER descending)::BIGINT AS tp,
    sum(sum(1 - y_true)) OVER (PARTITION BY run_id) AS benign,
    sum(sum(y_true)) OVER (PARTITION BY run_id) AS attacks
FROM judged_predictions
GROUP BY run_id, y_score
WINDOW descending AS (PARTITION BY run_id ORDER BY y_score DESC)
