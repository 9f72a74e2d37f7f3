-- uses: labelled_requests
WITH texts AS (
    SELECT row_id, regexp_extract_all(lowered, '[\pL\pN_]{2,}') AS words
    FROM labelled_requests
    JOIN normalized_requests ON source = 'raw' AND id = row_id
),
terms AS (
    SELECT row_id, unnest(words) AS term FROM texts
    UNION ALL
    SELECT row_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM texts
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
