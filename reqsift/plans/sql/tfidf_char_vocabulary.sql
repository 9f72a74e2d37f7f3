-- uses: labelled_requests
WITH texts AS (
    SELECT row_id, regexp_replace(lowered, '[\t-\r\x1c-\x1f\x85\pZ]{2,}', ' ', 'g') AS line
    FROM labelled_requests
    JOIN normalized_requests ON source = 'raw' AND id = row_id
),
terms AS (
    SELECT
        row_id,
        unnest(flatten(
            list_transform(range(1, 4), lambda i: regexp_extract_all(line[i:], '(?s)...'))
            || list_transform(range(1, 5), lambda i: regexp_extract_all(line[i:], '(?s)....'))
            || list_transform(range(1, 6), lambda i: regexp_extract_all(line[i:], '(?s).....'))
        )) AS term
    FROM texts
),
chosen AS (
    SELECT term, count(DISTINCT row_id) AS document_frequency, count(*) AS corpus_frequency
    FROM terms
    GROUP BY term
    HAVING document_frequency >= 10
    ORDER BY corpus_frequency DESC, term
    LIMIT 300
)
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
    document_frequency,
    corpus_frequency,
    ln((1 + (SELECT count(*) FROM texts)) / (1 + document_frequency)) + 1 AS idf
FROM chosen
