-- uses: labelled_requests, normalize_live_requests
SELECT
    request_id,
    method,
    list_position(categories, method) - 1 AS slot,
    list_transform(categories, lambda category: (category = method)::INTEGER) AS one_hot
FROM (
    SELECT *, (SELECT list_sort(list(DISTINCT method)) FROM labelled_requests) AS categories
    FROM normalize_live_requests
)
