-- uses: fold_training_rows, labelled_term_counts
WITH chosen AS (
    SELECT fold, term, count(*) AS document_frequency
    FROM fold_training_rows
    JOIN labelled_term_counts USING (row_id)
    GROUP BY fold, term
    HAVING document_frequency >= 10
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY sum(occurrences) DESC, term) <= 300
)
SELECT
    fold,
    term,
    (row_number() OVER (PARTITION BY fold ORDER BY term) - 1)::INTEGER AS term_index,
    document_frequency,
    ln((1 + requests) / (1 + document_frequency)) + 1 AS idf
FROM chosen
JOIN (SELECT fold, count(*) AS requests FROM fold_training_rows GROUP BY fold) USING (fold)
