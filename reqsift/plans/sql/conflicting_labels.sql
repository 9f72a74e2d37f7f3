-- uses: normalize_labels
SELECT
    coalesce(url, '') AS url,
    coalesce(content, '') AS body,
    min(row_id) AS first_row_id,
    count(*) FILTER (true_label = 0) AS benign_rows,
    count(*) FILTER (true_label = 1) AS attack_rows
FROM http_requests
JOIN normalize_labels USING (classification)
WHERE true_label IN (0, 1)
GROUP BY 1, 2
HAVING count(DISTINCT true_label) = 2
