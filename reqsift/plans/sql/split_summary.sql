-- uses: labelled_requests
WITH classes AS (
    SELECT true_label, count(*) AS size, sum(count(*)) OVER () AS everything
    FROM labelled_requests
    GROUP BY true_label
),
shares AS (
    SELECT
        *,
        everything - (everything + 4) // 5 AS wanted,
        size * wanted // everything AS quota,
        size * wanted % everything AS remainder
    FROM classes
),
sides AS (
    SELECT
        true_label,
        size,
        quota + (
            row_number() OVER (ORDER BY remainder DESC, true_label) <= wanted - sum(quota) OVER ()
        )::INTEGER AS train
    FROM shares
)
SELECT
    sum(train)::BIGINT AS train_size,
    sum(size - train)::BIGINT AS test_size,
    sum(train * true_label) / sum(train) AS positive_ratio_train,
    sum((size - train) * true_label) / sum(size - train) AS positive_ratio_test,
    42 AS random_state
FROM sides
