-- duplicate_rows: the expected result of the job of the same name, over the tables as views.
SELECT subset, intake_id, PatientID, copies FROM (
  SELECT 'row' AS subset, intake_id, PatientID, count(*) OVER (PARTITION BY PatientID, CenterID, Gender, Tobacco, Alcohol, Performance_status, Surgery, Chemotherapy, Age, Weight, Notes, Outcome, split, intake_id, recorded_at) AS copies FROM clinical_intake
  UNION ALL
  SELECT 'patient' AS subset, intake_id, PatientID, count(*) OVER (PARTITION BY regexp_replace(PatientID, '^\s+|\s+$', '', 'g')) AS copies FROM clinical_intake
) WHERE copies > 1
