-- uses: labelled_lexical_values
WITH ranked AS (
    SELECT
        feature,
        true_label,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM labelled_lexical_values
    WINDOW ascending AS (PARTITION BY feature ORDER BY round(value, 9))
),
areas AS (
    SELECT
        feature,
        sum(true_label) AS attacks,
        (sum(mean_rank * true_label) - attacks * (attacks + 1) / 2)
            / nullif(attacks * (count(*) - attacks), 0) AS roc_auc
    FROM ranked
    GROUP BY feature
)
SELECT
    feature,
    roc_auc,
    (row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 14) DESC, feature))::INTEGER AS place
FROM areas
