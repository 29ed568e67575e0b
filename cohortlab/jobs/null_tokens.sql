-- null_tokens: the expected result of the job of the same name, over the tables as views.
SELECT source, col AS "column", v AS token, count(*) AS rows FROM (SELECT 'clinical' AS source, 'PatientID' AS col, PatientID AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'CenterID' AS col, CenterID AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Gender' AS col, Gender AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Tobacco' AS col, Tobacco AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Alcohol' AS col, Alcohol AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Performance_status' AS col, Performance_status AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Age' AS col, Age AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Weight' AS col, Weight AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'Notes' AS col, Notes AS v FROM clinical_intake UNION ALL SELECT 'clinical' AS source, 'split' AS col, split AS v FROM clinical_intake UNION ALL SELECT 'ct' AS source, 'PatientID' AS col, PatientID AS v FROM ct_features UNION ALL SELECT 'ct' AS source, 'CenterID' AS col, CenterID AS v FROM ct_features UNION ALL SELECT 'ct' AS source, 'level_total' AS col, level_total AS v FROM ct_features UNION ALL SELECT 'ct' AS source, 'split' AS col, split AS v FROM ct_features UNION ALL SELECT 'pet' AS source, 'PatientID' AS col, PatientID AS v FROM pet_features UNION ALL SELECT 'pet' AS source, 'CenterID' AS col, CenterID AS v FROM pet_features UNION ALL SELECT 'pet' AS source, 'level_total' AS col, level_total AS v FROM pet_features UNION ALL SELECT 'pet' AS source, 'split' AS col, split AS v FROM pet_features) WHERE v IN ('?', 'NA', 'N/A', 'na', '-', 'None', 'null', 'Nan', 'nan', 'NaN', 'none', 'Null', 'NULL', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', '-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN', '') GROUP BY source, col, v
