-- Every row of the labelled table (source raw) and every distinct live request (source live).
SELECT
    source,
    id,
    regexp_replace(
        upper(replace(coalesce(method, 'UNKNOWN'), 'ß', 'SS')),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS method,
    coalesce(url, '') AS url,
    coalesce(content, '') AS body,
    regexp_replace(
        concat(url, ' ', content), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS raw_request,
    lower(replace(raw_request, 'İ', 'i̇')) AS lowered
FROM (
    SELECT 'raw' AS source, row_id AS id, method, url, content FROM http_requests
    UNION
    SELECT 'live', request_id, method, url, content FROM live_requests
)
