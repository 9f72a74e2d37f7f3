-- uses: evaluation_report
SELECT *, requests / nullif(sum(requests) OVER (PARTITION BY run_id, true_label), 0) AS share
FROM (
    SELECT
        run_id,
        unnest([0, 0, 1, 1]) AS true_label,
        unnest([0, 1, 0, 1]) AS predicted_label,
        unnest([tn, fp, fn, tp]) AS requests
    FROM evaluation_report
)
