-- uses: labelled_lexical_values, lexical_values, live_request_times
WITH live AS (
    SELECT happened_at::DATE AS request_day, feature, value
    FROM live_request_times JOIN lexical_values ON source = 'live' AND id = request_id
),
pooled AS (
    SELECT request_day, feature, value, true AS is_live FROM live
    UNION ALL
    SELECT request_day, feature, value, false
    FROM labelled_lexical_values, (SELECT DISTINCT request_day FROM live)
),
gaps AS (
    SELECT *, abs(
        count_if(is_live) OVER upto / count_if(is_live) OVER whole
        - count_if(NOT is_live) OVER upto / nullif(count_if(NOT is_live) OVER whole, 0)
    ) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY request_day, feature),
           upto AS (PARTITION BY request_day, feature ORDER BY round(value, 9))
)
SELECT
    request_day,
    feature,
    count(*) FILTER (is_live) AS requests,
    avg(value) FILTER (is_live) AS live_mean,
    avg(value) FILTER (NOT is_live) AS labelled_mean,
    max(gap) AS distance
FROM gaps
GROUP BY request_day, feature
