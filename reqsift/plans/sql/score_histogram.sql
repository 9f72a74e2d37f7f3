-- uses: judged_predictions
WITH ranges AS (
    SELECT
        run_id,
        min(y_score) - if(min(y_score) = max(y_score), 0.5, 0) AS low,
        max(y_score) + if(min(y_score) = max(y_score), 0.5, 0) AS high
    FROM judged_predictions
    GROUP BY run_id
),
edges AS (
    SELECT
        run_id,
        unnest([0, 1]) AS true_label,
        bin_no,
        low + bin_no * ((high - low) / 30) AS bin_start,
        if(bin_no = 29, high, low + (bin_no + 1) * ((high - low) / 30)) AS bin_end
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin_no FROM ranges)
)
SELECT edges.run_id, true_label, bin_no, bin_start, bin_end, count(y_score) AS requests
FROM edges
LEFT JOIN judged_predictions AS found
    ON found.run_id = edges.run_id
    AND y_true = true_label
    AND y_score >= bin_start
    AND y_score < bin_end + (bin_no = 29)::INTEGER
GROUP BY ALL
