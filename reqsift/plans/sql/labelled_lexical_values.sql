-- uses: labelled_requests, lexical_values
SELECT row_id, true_label, feature, value
FROM labelled_requests
JOIN lexical_values ON source = 'raw' AND id = row_id
