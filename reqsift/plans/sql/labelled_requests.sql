-- uses: clean_requests
SELECT * FROM clean_requests WHERE true_label IN (0, 1)
