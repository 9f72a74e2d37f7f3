-- uses: labelled_requests
WITH members AS (
    SELECT
        row_id,
        true_label,
        min(row_id) OVER (PARTITION BY true_label) AS first_of_class,
        row_number() OVER (PARTITION BY true_label ORDER BY row_id) AS turn
    FROM labelled_requests
),
dealt AS (
    SELECT true_label, (row_number() OVER (ORDER BY first_of_class, row_id) - 1) % 5 AS fold
    FROM members
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY true_label ORDER BY fold) AS turn FROM dealt
)
SELECT row_id, true_label, fold::INTEGER AS fold
FROM members
JOIN places USING (true_label, turn)
