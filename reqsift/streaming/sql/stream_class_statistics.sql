-- uses: labelled_requests
SELECT
    true_label,
    count(*) AS requests,
    avg(length(url) + length(body)) AS average_request_length,
    min(length(url) + length(body))::INTEGER AS min_request_length,
    max(length(url) + length(body))::INTEGER AS max_request_length
FROM labelled_requests
GROUP BY true_label
