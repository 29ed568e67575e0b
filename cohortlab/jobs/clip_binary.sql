-- clip_binary: the expected result of the job of the same name, over the tables as views.
SELECT col AS "column", b AS "before", CASE WHEN (b) < 0 THEN 0.0 WHEN (b) > 1 THEN 1.0 ELSE (b) END AS "after", count(*) AS rows FROM (SELECT 'Tobacco' AS col, CASE WHEN regexp_full_match(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS b FROM clinical_intake UNION ALL SELECT 'Alcohol' AS col, CASE WHEN regexp_full_match(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS b FROM clinical_intake UNION ALL SELECT 'Surgery' AS col, CASE WHEN (lower(CAST(Surgery AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE Surgery END AS b FROM clinical_intake UNION ALL SELECT 'Chemotherapy' AS col, CAST(Chemotherapy AS DOUBLE) AS b FROM clinical_intake UNION ALL SELECT 'Outcome' AS col, CAST(Outcome AS DOUBLE) AS b FROM clinical_intake) GROUP BY col, b
