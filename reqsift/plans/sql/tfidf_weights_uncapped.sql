-- uses: qualified_terms
SELECT
    id AS request_id,
    term,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
FROM term_counts
JOIN qualified_terms USING (term)
WHERE source = 'live'
