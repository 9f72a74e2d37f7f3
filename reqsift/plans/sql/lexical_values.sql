-- uses: lexical_measures
SELECT source, id, feature, value
FROM lexical_measures UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (source, id))))
