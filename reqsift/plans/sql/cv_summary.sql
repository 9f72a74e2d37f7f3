WITH settings AS (
    SELECT
        search_id,
        c_value,
        subset,
        metric,
        count(*)::INTEGER AS folds,
        CASE WHEN count(usable) = folds THEN avg(usable) END AS mean_score,
        CASE WHEN count(usable) = folds THEN stddev_pop(usable) END AS std_score
    FROM (SELECT *, CASE WHEN isfinite(score) THEN score END AS usable FROM fold_scores)
    GROUP BY search_id, c_value, subset, metric
)
SELECT *, CASE WHEN subset = 'test' THEN (rank() OVER best_first)::INTEGER END AS rank_score
FROM settings
WINDOW best_first AS (
    PARTITION BY search_id, subset, metric ORDER BY round(mean_score, 9) DESC NULLS LAST
)
