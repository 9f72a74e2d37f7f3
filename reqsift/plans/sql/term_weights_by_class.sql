-- uses: tfidf_weights
SELECT
    term,
    count(*) FILTER (true_label = 0) AS benign_requests,
    count(*) FILTER (true_label = 1) AS attack_requests,
    sum(weight * (1 - true_label))
        / (SELECT nullif(sum(1 - true_label), 0) FROM labelled_requests) AS benign_mean,
    sum(weight * true_label)
        / (SELECT nullif(sum(true_label), 0) FROM labelled_requests) AS attack_mean
FROM tfidf_weights
JOIN labelled_requests USING (row_id)
GROUP BY term
