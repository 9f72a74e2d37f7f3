-- uses: labelled_lexical_values
WITH ranges AS (
    SELECT
        feature,
        true_label,
        CASE
            WHEN feature = 'unique_special_char_count' THEN 30
            WHEN feature IN ('parameter_count', 'suspicious_keyword_count') THEN 40
            WHEN ends_with(feature, '_ratio') THEN 50
            ELSE 60
        END AS bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM labelled_lexical_values
    WHERE feature <> 'digit_count'
    GROUP BY feature, true_label
),
edges AS (
    SELECT
        *,
        bin_no = bins - 1 AS is_last,
        low + bin_no * ((high - low) / bins) AS bin_start,
        if(is_last, high, low + (bin_no + 1) * ((high - low) / bins)) AS bin_end
    FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM ranges)
)
SELECT edges.feature, edges.true_label, bin_no, bin_start, bin_end, count(value) AS requests
FROM edges
LEFT JOIN labelled_lexical_values AS found
    ON found.feature = edges.feature
    AND found.true_label = edges.true_label
    AND value >= bin_start
    AND value < bin_end + is_last::INTEGER
GROUP BY ALL
