-- uses: dedup_keep_first, clean_requests
SELECT
    host,
    count(*) AS raw_rows,
    count(*) FILTER (copies IS NULL) AS duplicate_rows,
    count(*) FILTER (copies IS NOT NULL AND true_label IS NULL) AS rejected_rows,
    count(*) FILTER (true_label = 0) AS benign_rows,
    count(*) FILTER (true_label = 1) AS attack_rows,
    count(*) FILTER (true_label NOT IN (0, 1)) AS other_label_rows
FROM http_requests
LEFT JOIN dedup_keep_first USING (row_id)
LEFT JOIN clean_requests USING (row_id)
GROUP BY host
