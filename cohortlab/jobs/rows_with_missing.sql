-- rows_with_missing: the expected result of the job of the same name, over the tables as views.
SELECT sample_id, n_missing FROM (SELECT sample_id, CAST((sample_id IS NULL)::INT + (Age IS NULL OR (lower(CAST(Age AS VARCHAR)) LIKE '%nan%'))::INT + (BMI IS NULL OR (lower(CAST(BMI AS VARCHAR)) LIKE '%nan%'))::INT + (Cholesterol IS NULL OR (lower(CAST(Cholesterol AS VARCHAR)) LIKE '%nan%'))::INT + (BloodPressure IS NULL OR (lower(CAST(BloodPressure AS VARCHAR)) LIKE '%nan%'))::INT + (HeartRate IS NULL OR (lower(CAST(HeartRate AS VARCHAR)) LIKE '%nan%'))::INT + (Hemoglobin IS NULL OR (lower(CAST(Hemoglobin AS VARCHAR)) LIKE '%nan%'))::INT + (Glucose IS NULL OR (lower(CAST(Glucose AS VARCHAR)) LIKE '%nan%'))::INT + (SmokingStatus IS NULL OR (lower(CAST(SmokingStatus AS VARCHAR)) LIKE '%nan%'))::INT + (PhysicalActivity IS NULL OR (lower(CAST(PhysicalActivity AS VARCHAR)) LIKE '%nan%'))::INT + (FamilyHistory IS NULL OR (lower(CAST(FamilyHistory AS VARCHAR)) LIKE '%nan%'))::INT + (LDL IS NULL OR (lower(CAST(LDL AS VARCHAR)) LIKE '%nan%'))::INT + (HDL IS NULL OR (lower(CAST(HDL AS VARCHAR)) LIKE '%nan%'))::INT + (Triglycerides IS NULL OR (lower(CAST(Triglycerides AS VARCHAR)) LIKE '%nan%'))::INT + (CRP IS NULL OR (lower(CAST(CRP AS VARCHAR)) LIKE '%nan%'))::INT + (WhiteBloodCellCount IS NULL OR (lower(CAST(WhiteBloodCellCount AS VARCHAR)) LIKE '%nan%'))::INT + (Platelets IS NULL OR (lower(CAST(Platelets AS VARCHAR)) LIKE '%nan%'))::INT + (VitaminD IS NULL OR (lower(CAST(VitaminD AS VARCHAR)) LIKE '%nan%'))::INT + (Calcium IS NULL OR (lower(CAST(Calcium AS VARCHAR)) LIKE '%nan%'))::INT + (KidneyFunction IS NULL OR (lower(CAST(KidneyFunction AS VARCHAR)) LIKE '%nan%'))::INT + (LiverEnzymes IS NULL OR (lower(CAST(LiverEnzymes AS VARCHAR)) LIKE '%nan%'))::INT + (Class IS NULL)::INT + (split IS NULL)::INT AS INTEGER) AS n_missing FROM blood_panel) WHERE n_missing > 0
