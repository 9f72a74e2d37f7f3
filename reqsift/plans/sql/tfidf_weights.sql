-- uses: tfidf_vocabulary
SELECT
    row_id,
    term,
    occurrences::INTEGER AS occurrences,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM labelled_term_counts
JOIN tfidf_vocabulary USING (term)
