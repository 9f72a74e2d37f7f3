-- uses: stratified_folds
SELECT row_id, true_label, unnest(list_filter([0, 1, 2, 3, 4], lambda f: f <> own.fold)) AS fold
FROM stratified_folds AS own
