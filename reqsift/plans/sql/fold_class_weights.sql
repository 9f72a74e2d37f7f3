-- uses: fold_training_rows
SELECT
    fold,
    true_label,
    count(*) AS training_rows,
    sum(count(*)) OVER classes / (count(*) * count(*) OVER classes) AS weight
FROM fold_training_rows
GROUP BY fold, true_label
WINDOW classes AS (PARTITION BY fold)
