-- dedup_keep_first: the expected result of the job of the same name, over the tables as views.
SELECT 'key' AS mode, min(intake_id) AS intake_id, regexp_replace(PatientID, '^\s+|\s+$', '', 'g') AS PatientID FROM clinical_intake GROUP BY regexp_replace(PatientID, '^\s+|\s+$', '', 'g')
UNION ALL
SELECT DISTINCT 'row' AS mode, intake_id, regexp_replace(PatientID, '^\s+|\s+$', '', 'g') AS PatientID FROM (SELECT DISTINCT * FROM clinical_intake)
