-- uses: judged_predictions
SELECT
    a.run_id AS run_a,
    b.run_id AS run_b,
    count(*) AS shared,
    count(*) FILTER (a.y_pred = a.y_true AND b.y_pred = b.y_true) AS both_right,
    count(*) FILTER (a.y_pred = a.y_true AND b.y_pred <> b.y_true) AS only_a_right,
    count(*) FILTER (a.y_pred <> a.y_true AND b.y_pred = b.y_true) AS only_b_right,
    count(*) FILTER (a.y_pred <> a.y_true AND b.y_pred <> b.y_true) AS both_wrong,
    avg(abs(a.y_score - b.y_score)) AS mean_score_gap
FROM judged_predictions AS a
JOIN judged_predictions AS b ON a.row_id = b.row_id AND a.run_id < b.run_id
GROUP BY run_a, run_b
