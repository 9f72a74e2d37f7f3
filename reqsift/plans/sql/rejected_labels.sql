-- uses: dedup_keep_first, clean_requests
SELECT
    row_id,
    url,
    content,
    classification,
    CASE
        WHEN regexp_full_match(coalesce(classification, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
            THEN 'missing'
        WHEN regexp_full_match(
            regexp_replace(classification, '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'),
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN 'out_of_range'
        ELSE 'unknown_text'
    END AS reason
FROM dedup_keep_first
ANTI JOIN clean_requests USING (row_id)
