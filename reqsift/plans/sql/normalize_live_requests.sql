-- uses: normalized_requests
SELECT id AS request_id, method, url, body, raw_request
FROM normalized_requests
WHERE source = 'live'
