-- canonical_category: the expected result of the job of the same name, over the tables as views.
SELECT raw, CASE WHEN (raw IS NULL OR raw IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', '') OR regexp_replace(raw, '^\s+|\s+$', '', 'g') IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', '')) THEN NULL WHEN upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) = 'MALE' THEN 'M' WHEN upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) = 'FEMALE' THEN 'F' ELSE upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) END AS gender, count(*) AS rows FROM (SELECT Gender AS raw FROM clinical_intake) GROUP BY raw
