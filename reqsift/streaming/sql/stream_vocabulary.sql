-- uses: term_counts
SELECT
    term,
    count(*) AS document_frequency,
    sum(occurrences)::BIGINT AS corpus_frequency,
    ln((1 + (SELECT count(DISTINCT request_id) FROM live_requests)) / (1 + count(*))) + 1 AS idf
FROM term_counts
WHERE source = 'live'
GROUP BY term
HAVING document_frequency >= 10
ORDER BY corpus_frequency DESC, term
LIMIT 300
