-- uses: labelled_lexical_values
SELECT
    feature,
    true_label,
    count(*) AS requests,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM labelled_lexical_values
GROUP BY feature, true_label
