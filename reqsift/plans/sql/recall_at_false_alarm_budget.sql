-- uses: score_thresholds
WITH candidates AS (
    SELECT *, 1000 * fp <= budget_per_mille * benign AS affordable
    FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM score_thresholds)
)
SELECT
    run_id,
    budget_per_mille,
    min(threshold) FILTER (affordable) AS threshold,
    max(if(affordable, fp, 0)) AS fp,
    max(if(affordable, tp, 0)) AS tp,
    max(if(affordable, candidates.tp, 0) / greatest(attacks, 1)) AS recall
FROM candidates
GROUP BY run_id, budget_per_mille
