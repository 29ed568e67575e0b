-- impute_median_fitted: the expected result of the job of the same name, over the tables as views.
WITH m AS (SELECT median(Age) AS m_Age, median(BMI) AS m_BMI, median(Cholesterol) AS m_Cholesterol, median(BloodPressure) AS m_BloodPressure, median(HeartRate) AS m_HeartRate, median(Hemoglobin) AS m_Hemoglobin, median(Glucose) AS m_Glucose, median(SmokingStatus) AS m_SmokingStatus, median(PhysicalActivity) AS m_PhysicalActivity, median(FamilyHistory) AS m_FamilyHistory, median(LDL) AS m_LDL, median(HDL) AS m_HDL, median(Triglycerides) AS m_Triglycerides, median(CRP) AS m_CRP, median(WhiteBloodCellCount) AS m_WhiteBloodCellCount, median(Platelets) AS m_Platelets, median(VitaminD) AS m_VitaminD, median(Calcium) AS m_Calcium, median(KidneyFunction) AS m_KidneyFunction, median(LiverEnzymes) AS m_LiverEnzymes FROM blood_panel WHERE split = 'train') SELECT sample_id, 'Age' AS "column", coalesce(Age, m.m_Age) AS value, (Age IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Age IS NOT NULL UNION ALL SELECT sample_id, 'BMI' AS "column", coalesce(BMI, m.m_BMI) AS value, (BMI IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_BMI IS NOT NULL UNION ALL SELECT sample_id, 'Cholesterol' AS "column", coalesce(Cholesterol, m.m_Cholesterol) AS value, (Cholesterol IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Cholesterol IS NOT NULL UNION ALL SELECT sample_id, 'BloodPressure' AS "column", coalesce(BloodPressure, m.m_BloodPressure) AS value, (BloodPressure IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_BloodPressure IS NOT NULL UNION ALL SELECT sample_id, 'HeartRate' AS "column", coalesce(HeartRate, m.m_HeartRate) AS value, (HeartRate IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_HeartRate IS NOT NULL UNION ALL SELECT sample_id, 'Hemoglobin' AS "column", coalesce(Hemoglobin, m.m_Hemoglobin) AS value, (Hemoglobin IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Hemoglobin IS NOT NULL UNION ALL SELECT sample_id, 'Glucose' AS "column", coalesce(Glucose, m.m_Glucose) AS value, (Glucose IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Glucose IS NOT NULL UNION ALL SELECT sample_id, 'SmokingStatus' AS "column", coalesce(SmokingStatus, m.m_SmokingStatus) AS value, (SmokingStatus IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_SmokingStatus IS NOT NULL UNION ALL SELECT sample_id, 'PhysicalActivity' AS "column", coalesce(PhysicalActivity, m.m_PhysicalActivity) AS value, (PhysicalActivity IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_PhysicalActivity IS NOT NULL UNION ALL SELECT sample_id, 'FamilyHistory' AS "column", coalesce(FamilyHistory, m.m_FamilyHistory) AS value, (FamilyHistory IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_FamilyHistory IS NOT NULL UNION ALL SELECT sample_id, 'LDL' AS "column", coalesce(LDL, m.m_LDL) AS value, (LDL IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_LDL IS NOT NULL UNION ALL SELECT sample_id, 'HDL' AS "column", coalesce(HDL, m.m_HDL) AS value, (HDL IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_HDL IS NOT NULL UNION ALL SELECT sample_id, 'Triglycerides' AS "column", coalesce(Triglycerides, m.m_Triglycerides) AS value, (Triglycerides IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Triglycerides IS NOT NULL UNION ALL SELECT sample_id, 'CRP' AS "column", coalesce(CRP, m.m_CRP) AS value, (CRP IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_CRP IS NOT NULL UNION ALL SELECT sample_id, 'WhiteBloodCellCount' AS "column", coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount) AS value, (WhiteBloodCellCount IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_WhiteBloodCellCount IS NOT NULL UNION ALL SELECT sample_id, 'Platelets' AS "column", coalesce(Platelets, m.m_Platelets) AS value, (Platelets IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Platelets IS NOT NULL UNION ALL SELECT sample_id, 'VitaminD' AS "column", coalesce(VitaminD, m.m_VitaminD) AS value, (VitaminD IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_VitaminD IS NOT NULL UNION ALL SELECT sample_id, 'Calcium' AS "column", coalesce(Calcium, m.m_Calcium) AS value, (Calcium IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_Calcium IS NOT NULL UNION ALL SELECT sample_id, 'KidneyFunction' AS "column", coalesce(KidneyFunction, m.m_KidneyFunction) AS value, (KidneyFunction IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_KidneyFunction IS NOT NULL UNION ALL SELECT sample_id, 'LiverEnzymes' AS "column", coalesce(LiverEnzymes, m.m_LiverEnzymes) AS value, (LiverEnzymes IS NULL) AS filled FROM blood_panel, m WHERE split = 'test' AND m.m_LiverEnzymes IS NOT NULL
