-- uses: dedup_keep_first, normalize_labels, normalized_requests
SELECT kept.row_id, fields.method, fields.url, fields.body, fields.raw_request, labels.true_label
FROM dedup_keep_first AS kept
JOIN normalized_requests AS fields ON fields.source = 'raw' AND fields.id = kept.row_id
JOIN normalize_labels AS labels USING (classification)
WHERE labels.true_label IS NOT NULL
