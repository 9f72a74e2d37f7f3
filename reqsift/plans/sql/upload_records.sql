-- uses: check_request_files
WITH records AS (
    SELECT
        file_id,
        record_no,
        names,
        -- The whole cells that stand for a missing value.
        list_transform(cells, lambda cell: CASE WHEN cell NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN cell END) AS fields
    FROM upload_cells
    JOIN upload_headers USING (file_id)
    JOIN check_request_files USING (file_id)
    WHERE status = 'ok' AND record_no > 0
)
SELECT
    file_id,
    record_no,
    fields[1] AS label,
    fields[list_position(names, 'Method')] AS method,
    fields[list_position(names, 'URL')] AS url,
    fields[list_position(names, 'content')] AS content,
    fields[list_position(names, 'classification')] AS classification
FROM records
