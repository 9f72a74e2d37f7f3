SELECT *, ['tn', 'fp', 'fn', 'tp'][2 * y_true + y_pred + 1] AS outcome
FROM scored_requests
WHERE y_true IN (0, 1) AND y_pred IN (0, 1) AND y_score BETWEEN 0 AND 1 AND NOT isnan(y_score)
