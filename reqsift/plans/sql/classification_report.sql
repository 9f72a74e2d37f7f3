-- uses: evaluation_report
WITH tallies AS (
    SELECT
        run_id,
        unnest(['0', '1']) AS line,
        unnest([tn, tp]) AS hits,
        unnest([tn + fn, tp + fp]) AS predicted,
        unnest([tn + fp, tp + fn]) AS support
    FROM evaluation_report
),
classes AS (
    SELECT
        run_id,
        line,
        hits / greatest(predicted, 1) AS "precision",
        hits / greatest(support, 1) AS recall,
        2 * hits / (predicted + support) AS f1,
        support
    FROM tallies
    WHERE predicted + support > 0
)
SELECT * FROM classes
UNION ALL
SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, requests FROM evaluation_report
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY run_id
UNION ALL
SELECT
    run_id,
    'weighted avg',
    sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support),
    sum(support)::BIGINT
FROM classes
GROUP BY run_id
