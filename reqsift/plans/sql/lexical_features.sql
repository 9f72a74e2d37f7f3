-- uses: lexical_measures
SELECT id AS row_id, * EXCLUDE (source, id) FROM lexical_measures WHERE source = 'raw'
