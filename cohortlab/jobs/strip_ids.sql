-- strip_ids: the expected result of the job of the same name, over the tables as views.
SELECT intake_id, PatientID AS raw, regexp_replace(PatientID, '^\s+|\s+$', '', 'g') AS patient_id FROM clinical_intake
