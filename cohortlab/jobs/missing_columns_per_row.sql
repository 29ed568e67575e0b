-- missing_columns_per_row: the expected result of the job of the same name, over the tables as views.
SELECT sample_id, missing_columns FROM (SELECT sample_id, list_filter([CASE WHEN (sample_id IS NULL) THEN 'sample_id' END, CASE WHEN (Age IS NULL OR (lower(CAST(Age AS VARCHAR)) LIKE '%nan%')) THEN 'Age' END, CASE WHEN (BMI IS NULL OR (lower(CAST(BMI AS VARCHAR)) LIKE '%nan%')) THEN 'BMI' END, CASE WHEN (Cholesterol IS NULL OR (lower(CAST(Cholesterol AS VARCHAR)) LIKE '%nan%')) THEN 'Cholesterol' END, CASE WHEN (BloodPressure IS NULL OR (lower(CAST(BloodPressure AS VARCHAR)) LIKE '%nan%')) THEN 'BloodPressure' END, CASE WHEN (HeartRate IS NULL OR (lower(CAST(HeartRate AS VARCHAR)) LIKE '%nan%')) THEN 'HeartRate' END, CASE WHEN (Hemoglobin IS NULL OR (lower(CAST(Hemoglobin AS VARCHAR)) LIKE '%nan%')) THEN 'Hemoglobin' END, CASE WHEN (Glucose IS NULL OR (lower(CAST(Glucose AS VARCHAR)) LIKE '%nan%')) THEN 'Glucose' END, CASE WHEN (SmokingStatus IS NULL OR (lower(CAST(SmokingStatus AS VARCHAR)) LIKE '%nan%')) THEN 'SmokingStatus' END, CASE WHEN (PhysicalActivity IS NULL OR (lower(CAST(PhysicalActivity AS VARCHAR)) LIKE '%nan%')) THEN 'PhysicalActivity' END, CASE WHEN (FamilyHistory IS NULL OR (lower(CAST(FamilyHistory AS VARCHAR)) LIKE '%nan%')) THEN 'FamilyHistory' END, CASE WHEN (LDL IS NULL OR (lower(CAST(LDL AS VARCHAR)) LIKE '%nan%')) THEN 'LDL' END, CASE WHEN (HDL IS NULL OR (lower(CAST(HDL AS VARCHAR)) LIKE '%nan%')) THEN 'HDL' END, CASE WHEN (Triglycerides IS NULL OR (lower(CAST(Triglycerides AS VARCHAR)) LIKE '%nan%')) THEN 'Triglycerides' END, CASE WHEN (CRP IS NULL OR (lower(CAST(CRP AS VARCHAR)) LIKE '%nan%')) THEN 'CRP' END, CASE WHEN (WhiteBloodCellCount IS NULL OR (lower(CAST(WhiteBloodCellCount AS VARCHAR)) LIKE '%nan%')) THEN 'WhiteBloodCellCount' END, CASE WHEN (Platelets IS NULL OR (lower(CAST(Platelets AS VARCHAR)) LIKE '%nan%')) THEN 'Platelets' END, CASE WHEN (VitaminD IS NULL OR (lower(CAST(VitaminD AS VARCHAR)) LIKE '%nan%')) THEN 'VitaminD' END, CASE WHEN (Calcium IS NULL OR (lower(CAST(Calcium AS VARCHAR)) LIKE '%nan%')) THEN 'Calcium' END, CASE WHEN (KidneyFunction IS NULL OR (lower(CAST(KidneyFunction AS VARCHAR)) LIKE '%nan%')) THEN 'KidneyFunction' END, CASE WHEN (LiverEnzymes IS NULL OR (lower(CAST(LiverEnzymes AS VARCHAR)) LIKE '%nan%')) THEN 'LiverEnzymes' END, CASE WHEN (Class IS NULL) THEN 'Class' END, CASE WHEN (split IS NULL) THEN 'split' END], lambda x: x IS NOT NULL) AS missing_columns FROM blood_panel) WHERE len(missing_columns) > 0
