-- uses: qualified_terms
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
    document_frequency,
    corpus_frequency,
    idf
FROM (SELECT * FROM qualified_terms ORDER BY corpus_frequency DESC, term LIMIT 300)
