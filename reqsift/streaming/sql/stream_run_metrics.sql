-- uses: evaluation_report
SELECT * EXCLUDE (requests, roc_auc) FROM evaluation_report
