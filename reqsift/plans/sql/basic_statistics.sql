-- uses: labelled_requests
SELECT
    count(*) AS total_requests,
    count(*) FILTER (true_label = 1) AS attack_requests,
    count(*) FILTER (true_label = 0) AS benign_requests,
    coalesce(avg(true_label), 0) AS attack_ratio,
    avg(length(url) + length(body)) AS average_request_length,
    coalesce(min(length(url) + length(body)), 0)::INTEGER AS min_request_length,
    coalesce(max(length(url) + length(body)), 0)::INTEGER AS max_request_length
FROM labelled_requests
