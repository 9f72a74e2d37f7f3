SELECT row_id, method, url, content, classification, count(*) OVER same_request AS copies
FROM http_requests
WINDOW same_request AS (PARTITION BY url, content, classification)
QUALIFY row_id = min(row_id) OVER same_request
