-- uses: judged_predictions
SELECT
    run_id,
    least(floor(y_score * 10), 9)::INTEGER AS band_no,
    count(*) AS requests,
    avg(y_score) AS mean_score,
    avg(y_true) AS attack_share
FROM judged_predictions
GROUP BY run_id, band_no
