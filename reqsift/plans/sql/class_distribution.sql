-- uses: labelled_requests
SELECT if(true_label = 1, 'Attack', 'Benign') AS class_name, count(*) AS requests
FROM labelled_requests
GROUP BY true_label
