-- uses: upload_cells, upload_headers
WITH shapes AS (
    SELECT
        file_id, bool_or(unclosed) AS unclosed, max(len(cells)) AS widest, max(record_no) AS size
    FROM upload_cells
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN names IS NULL THEN 'empty'
        WHEN unclosed OR widest > len(names) THEN 'malformed'
        WHEN NOT list_has_all(names, ['Method', 'URL', 'classification']) THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'missing_columns' THEN array_to_string(
        list_filter(['Method', 'URL', 'classification'], lambda n: NOT list_contains(names, n)), ','
    ) END AS missing,
    CASE WHEN status = 'ok' THEN list_contains(names, 'content') END AS has_content,
    CASE WHEN status = 'ok' THEN size END AS records
FROM request_files
LEFT JOIN upload_headers USING (file_id)
LEFT JOIN shapes USING (file_id)
