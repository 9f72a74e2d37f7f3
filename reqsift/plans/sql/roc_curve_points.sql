-- uses: score_thresholds
WITH corners AS (
    SELECT *
    FROM score_thresholds
    WINDOW curve AS (PARTITION BY run_id ORDER BY threshold DESC)
    QUALIFY lag(fp) OVER curve + lead(fp) OVER curve IS DISTINCT FROM 2 * fp
        OR lag(tp) OVER curve + lead(tp) OVER curve IS DISTINCT FROM 2 * tp
    UNION
    SELECT run_id, NULL, 0, 0, benign, attacks FROM score_thresholds
)
SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
    threshold,
    fp,
    tp,
    fp / nullif(benign, 0) AS fpr,
    tp / nullif(attacks, 0) AS tpr
FROM corners
