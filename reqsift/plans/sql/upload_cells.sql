-- Every record of every upload as a list of cells; record_no 0 is the header.
WITH token_lists AS (
    SELECT
        file_id,
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '("([^"]|"")*")?([^",\r\n][^,\r\n]*)?[,\r\n]|"([^"]|"")*$'
        ) AS tokens
    FROM request_files
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM token_lists
),
cells AS (
    SELECT
        file_id,
        token_no,
        left(token, -1) AS written,
        regexp_extract(written, '^"([^"]|"")*"') AS quoted,
        replace(quoted[2:-2], '""', '"') || written[length(quoted) + 1:] AS cell,
        regexp_full_match(token, '"([^"]|"")*') AS unclosed,
        count(*) FILTER (NOT ends_with(token, ',')) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no
    FROM tokens
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
    list(cell ORDER BY token_no) AS cells,
    bool_or(unclosed) AS unclosed
FROM cells
GROUP BY file_id, line_no
HAVING count(*) > 1 OR max(written) <> ''
