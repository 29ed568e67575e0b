-- coerce_numeric: the expected result of the job of the same name, over the tables as views.
SELECT col AS "column", raw, CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value, count(*) AS rows
FROM (SELECT 'Age' AS col, Age AS raw FROM clinical_intake UNION ALL SELECT 'Weight' AS col, Weight AS raw FROM clinical_intake UNION ALL SELECT 'Performance_status' AS col, Performance_status AS raw FROM clinical_intake UNION ALL SELECT 'Tobacco' AS col, Tobacco AS raw FROM clinical_intake UNION ALL SELECT 'Alcohol' AS col, Alcohol AS raw FROM clinical_intake UNION ALL SELECT 'level_total' AS col, level_total AS raw FROM ct_features) GROUP BY col, raw
