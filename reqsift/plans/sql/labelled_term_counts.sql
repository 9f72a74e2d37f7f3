-- uses: labelled_requests, term_counts
SELECT row_id, true_label, term, occurrences
FROM labelled_requests
JOIN term_counts ON source = 'raw' AND id = row_id
