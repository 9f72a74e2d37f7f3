-- uses: labelled_lexical_values
WITH scales AS (
    SELECT feature, nullif(max(abs(value)), 0) AS scale
    FROM labelled_lexical_values
    GROUP BY feature
),
scaled AS (
    SELECT id AS request_id, feature, value / coalesce(scale, 1) AS value
    FROM lexical_values
    LEFT JOIN scales USING (feature)
    WHERE source = 'live'
)
SELECT *
FROM scaled PIVOT (max(value) FOR feature IN (
    'url_length', 'body_length', 'request_length', 'special_char_count', 'special_char_ratio',
    'parameter_count', 'unique_special_char_count', 'digit_count', 'digit_ratio',
    'uppercase_ratio', 'suspicious_keyword_count', 'entropy'
))
