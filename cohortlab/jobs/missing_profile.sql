-- missing_profile: the expected result of the job of the same name, over the tables as views.
SELECT col AS "column", missing, round_even(100.0 * missing / n, 2) AS pct,
CAST(row_number() OVER (ORDER BY missing DESC, col) AS INTEGER) AS rank FROM (SELECT 'PatientID' AS col, CAST(count(*) FILTER (WHERE PatientID IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'CenterID' AS col, CAST(count(*) FILTER (WHERE (CenterID IS NULL OR CenterID IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', '') OR regexp_replace(CenterID, '^\s+|\s+$', '', 'g') IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', ''))) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Gender' AS col, CAST(count(*) FILTER (WHERE (Gender IS NULL OR Gender IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', '') OR regexp_replace(Gender, '^\s+|\s+$', '', 'g') IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', ''))) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Tobacco' AS col, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Tobacco, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Alcohol' AS col, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Alcohol, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Performance_status' AS col, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Performance_status, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Performance_status, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Surgery' AS col, CAST(count(*) FILTER (WHERE (Surgery IS NULL OR (lower(CAST(Surgery AS VARCHAR)) LIKE '%nan%'))) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Chemotherapy' AS col, CAST(count(*) FILTER (WHERE Chemotherapy IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Age' AS col, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Age, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Age, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Weight' AS col, CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(Weight, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Notes' AS col, CAST(count(*) FILTER (WHERE (Notes IS NULL OR Notes IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', ''))) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'Outcome' AS col, CAST(count(*) FILTER (WHERE Outcome IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'split' AS col, CAST(count(*) FILTER (WHERE (split IS NULL OR split IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', ''))) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'intake_id' AS col, CAST(count(*) FILTER (WHERE intake_id IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake UNION ALL SELECT 'recorded_at' AS col, CAST(count(*) FILTER (WHERE recorded_at IS NULL) AS BIGINT) AS missing, count(*) AS n FROM clinical_intake)
