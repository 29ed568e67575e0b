-- fill_constant: the expected result of the job of the same name, over the tables as views.
SELECT intake_id, coalesce(t, 0.0) AS Tobacco, coalesce(a, 0.0) AS Alcohol,
CAST((t IS NULL)::INT + (a IS NULL)::INT AS INTEGER) AS filled
FROM (SELECT intake_id, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 THEN 0.0 WHEN (CASE WHEN regexp_full_match(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN regexp_full_match(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END AS t, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 THEN 0.0 WHEN (CASE WHEN regexp_full_match(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 1 THEN 1.0 ELSE (CASE WHEN regexp_full_match(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END AS a FROM clinical_intake)
