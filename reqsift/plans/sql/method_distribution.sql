-- uses: labelled_requests
SELECT
    method,
    count(*) AS requests,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, min(row_id)))::INTEGER AS place
FROM labelled_requests
GROUP BY method
