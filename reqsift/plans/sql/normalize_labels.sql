WITH spellings AS (
    SELECT
        classification,
        regexp_replace(
            classification, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        ) AS stripped,
        count(*) AS requests
    FROM http_requests
    GROUP BY classification
),
readings AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trunc(try_cast(stripped AS DOUBLE)) AS INTEGER)
        END AS as_number,
        CASE
            WHEN lower(replace(stripped, 'İ', 'i̇')) IN ('normal', 'benign') THEN 0
            WHEN lower(stripped) IN ('anomalous', 'attack') THEN 1
        END AS as_word
    FROM spellings
)
SELECT
    classification,
    CASE
        WHEN as_number IS NOT NULL THEN 'number'
        WHEN as_word IS NOT NULL THEN 'word'
        ELSE 'unusable'
    END AS read_as,
    coalesce(as_number, as_word) AS true_label,
    requests
FROM readings
