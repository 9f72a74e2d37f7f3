-- uses: upload_records
WITH earliest AS (
    SELECT
        *,
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS edges,
        lower(replace(regexp_replace(classification, edges, '', 'g'), 'İ', 'i̇')) AS spelling
    FROM upload_records
    WINDOW same_request AS (PARTITION BY url, content, classification ORDER BY file_id, record_no)
    QUALIFY row_number() OVER same_request = 1
)
SELECT
    file_id,
    record_no,
    regexp_replace(
        upper(replace(coalesce(method, 'UNKNOWN'), 'ß', 'SS')), edges, '', 'g'
    ) AS method,
    coalesce(url, '') AS url,
    coalesce(content, '') AS body,
    CASE
        WHEN regexp_full_match(spelling, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?')
            THEN try_cast(trunc(try_cast(spelling AS DOUBLE)) AS INTEGER)
        WHEN spelling IN ('normal', 'benign') THEN 0
        WHEN spelling IN ('anomalous', 'attack') THEN 1
    END AS true_label
FROM earliest
WHERE true_label IS NOT NULL
