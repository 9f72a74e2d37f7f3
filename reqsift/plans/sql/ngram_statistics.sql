-- uses: labelled_term_counts
SELECT term, count(*) AS document_frequency, sum(occurrences)::BIGINT AS corpus_frequency
FROM labelled_term_counts
GROUP BY term
