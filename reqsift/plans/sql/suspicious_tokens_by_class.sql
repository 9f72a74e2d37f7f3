-- uses: labelled_requests
WITH probes AS (
    SELECT
        true_label,
        lowered,
        -- The default suspicious keywords and special characters.
        unnest([
            'select', 'union', 'insert', 'update', 'delete', 'drop', 'sleep', 'benchmark',
            'script', 'iframe', '<img', 'onerror', 'onload',
            '''', '"', '<', '>', ';', '(', ')', '=', '%'
        ]) AS token
    FROM labelled_requests
    JOIN normalized_requests ON source = 'raw' AND id = row_id
)
SELECT
    token,
    true_label,
    if(length(token) = 1, 'character', 'keyword') AS kind,
    sum(len(string_split(lowered, token)) - 1)::BIGINT AS hits,
    count(*) FILTER (contains(lowered, token)) AS requests_hit,
    requests_hit / count(*) AS share_hit
FROM probes
GROUP BY token, true_label
