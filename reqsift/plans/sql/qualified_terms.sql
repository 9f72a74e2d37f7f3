-- uses: ngram_statistics
SELECT *, ln((1 + (SELECT count(*) FROM labelled_requests)) / (1 + document_frequency)) + 1 AS idf
FROM ngram_statistics
WHERE document_frequency >= 10
