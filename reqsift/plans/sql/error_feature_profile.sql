-- uses: judged_predictions, lexical_values
SELECT run_id, outcome, feature, count(*) AS requests, avg(value) AS mean_value
FROM judged_predictions
JOIN lexical_values ON source = 'raw' AND id = row_id
GROUP BY run_id, outcome, feature
