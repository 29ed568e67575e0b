-- duplicate_count: the expected result of the job of the same name, over the tables as views.
SELECT source, mode, CAST(rows AS BIGINT) AS rows, CAST(duplicates AS BIGINT) AS duplicates FROM (SELECT 'clinical' AS source, 'row' AS mode, (SELECT count(*) FROM clinical_intake) AS rows, (SELECT count(*) FROM clinical_intake) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clinical_intake)) AS duplicates UNION ALL SELECT 'clinical' AS source, 'key' AS mode, (SELECT count(*) FROM clinical_intake) AS rows, (SELECT count(*) FROM clinical_intake) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(PatientID, '^\s+|\s+$', '', 'g') FROM clinical_intake)) AS duplicates UNION ALL SELECT 'ct' AS source, 'row' AS mode, (SELECT count(*) FROM ct_features) AS rows, (SELECT count(*) FROM ct_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ct_features)) AS duplicates UNION ALL SELECT 'ct' AS source, 'key' AS mode, (SELECT count(*) FROM ct_features) AS rows, (SELECT count(*) FROM ct_features) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(PatientID, '^\s+|\s+$', '', 'g') FROM ct_features)) AS duplicates UNION ALL SELECT 'pet' AS source, 'row' AS mode, (SELECT count(*) FROM pet_features) AS rows, (SELECT count(*) FROM pet_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pet_features)) AS duplicates UNION ALL SELECT 'pet' AS source, 'key' AS mode, (SELECT count(*) FROM pet_features) AS rows, (SELECT count(*) FROM pet_features) - (SELECT count(*) FROM (SELECT DISTINCT regexp_replace(PatientID, '^\s+|\s+$', '', 'g') FROM pet_features)) AS duplicates)
