-- uses: lexical_measures
SELECT id AS request_id, * EXCLUDE (source, id) FROM lexical_measures WHERE source = 'live'
