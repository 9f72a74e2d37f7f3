-- uses: normalized_requests
WITH counted AS (
    SELECT
        *,
        list_transform(
            ['../', '%00', '$(', '|'], lambda entry: len(string_split(raw_request, entry)) - 1
        ) AS specials
    FROM normalized_requests
    WHERE source = 'live'
)
SELECT
    id AS request_id,
    list_sum(specials)::DOUBLE AS special_char_count,
    len(list_filter(specials, lambda hits: hits > 0))::DOUBLE AS unique_special_char_count,
    special_char_count / greatest(length(raw_request), 1) AS special_char_ratio,
    (
        len(regexp_extract_all(lowered, 'union[ +]select'))
        + len(regexp_extract_all(lowered, 'on(error|load)'))
        + len(regexp_extract_all(lowered, '%3[ce]'))
    )::DOUBLE AS suspicious_keyword_count,
    coalesce(list_entropy(regexp_extract_all(left(raw_request, 64), '(?s).')), 0) AS entropy
FROM counted
