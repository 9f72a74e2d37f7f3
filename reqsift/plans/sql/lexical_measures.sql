-- uses: normalized_requests
SELECT
    source,
    id,
    length(url)::DOUBLE AS url_length,
    length(body)::DOUBLE AS body_length,
    length(raw_request)::DOUBLE AS request_length,
    len(regexp_extract_all(raw_request, '[''"<>;()=%]'))::DOUBLE AS special_char_count,
    special_char_count / greatest(request_length, 1) AS special_char_ratio,
    len(regexp_extract_all(raw_request, '[=&]'))::DOUBLE AS parameter_count,
    list_unique(regexp_extract_all(raw_request, '[''"<>;()=%]'))::DOUBLE
        AS unique_special_char_count,
    -- The characters of the Unicode numeric types Decimal and Digit.
    len(regexp_extract_all(
        raw_request,
        '[\p{Nd}²³¹፩-፱᧚⁰⁴-⁹₀-₉①-⑨⑴-⑼⒈-⒐⓪⓵-⓽⓿❶-❾➀-➈➊-➒'
        || '\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}]'
    ))::DOUBLE AS digit_count,
    digit_count / greatest(request_length, 1) AS digit_ratio,
    -- The characters with the Unicode property Uppercase.
    len(regexp_extract_all(
        raw_request, '[\p{Lu}Ⅰ-ⅯⒶ-Ⓩ\x{1F130}-\x{1F149}\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]'
    )) / greatest(request_length, 1) AS uppercase_ratio,
    -- The default suspicious keywords.
    list_sum(list_transform(
        [
            'select', 'union', 'insert', 'update', 'delete', 'drop', 'sleep', 'benchmark',
            'script', 'iframe', '<img', 'onerror', 'onload'
        ],
        lambda keyword: len(string_split(lowered, keyword)) - 1
    ))::DOUBLE AS suspicious_keyword_count,
    coalesce(list_entropy(regexp_extract_all(left(raw_request, 2048), '(?s).')), 0) AS entropy
FROM normalized_requests
