-- uses: score_thresholds
SELECT run_id, threshold, fp, tp, tp / (tp + fp) AS "precision", tp / attacks AS recall
FROM score_thresholds
WHERE tp > 0
QUALIFY threshold = max(threshold) OVER (PARTITION BY run_id, tp)
