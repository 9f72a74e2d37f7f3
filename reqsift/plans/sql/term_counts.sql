-- uses: normalized_requests
WITH words AS (
    SELECT
        source,
        id,
        ' ' || unnest(regexp_extract_all(lowered, '[^\t-\r\x1c-\x1f\x85\pZ]+')) || ' ' AS word
    FROM normalized_requests
),
-- Cutting a word into pieces of n letters, from each of its first n letters, gives every n-gram.
cuts AS (
    SELECT
        source,
        id,
        unnest(flatten(
            list_transform([1, 2, 3], lambda i: regexp_extract_all(word[i:], '...'))
            || list_transform([1, 2, 3, 4], lambda i: regexp_extract_all(word[i:], '....'))
            || list_transform([1, 2, 3, 4, 5], lambda i: regexp_extract_all(word[i:], '.....'))
        )) AS term
    FROM words
)
SELECT source, id, term, count(*) AS occurrences
FROM cuts
GROUP BY ALL
