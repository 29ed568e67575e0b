-- iqr_bounds: the expected result of the job of the same name, over the tables as views.
SELECT 'sample_id' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(sample_id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(sample_id, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Age' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Age, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Age, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'BMI' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BMI, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BMI, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Cholesterol' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Cholesterol, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Cholesterol, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'BloodPressure' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BloodPressure, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BloodPressure, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'HeartRate' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HeartRate, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HeartRate, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Hemoglobin' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Hemoglobin, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Hemoglobin, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Glucose' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Glucose, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Glucose, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'SmokingStatus' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(SmokingStatus, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(SmokingStatus, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'PhysicalActivity' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(PhysicalActivity, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(PhysicalActivity, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'FamilyHistory' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(FamilyHistory, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(FamilyHistory, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'LDL' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'HDL' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Triglycerides' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Triglycerides, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Triglycerides, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'CRP' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(CRP, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CRP, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'WhiteBloodCellCount' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(WhiteBloodCellCount, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(WhiteBloodCellCount, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Platelets' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Platelets, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Platelets, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'VitaminD' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(VitaminD, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(VitaminD, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'Calcium' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Calcium, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Calcium, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'KidneyFunction' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(KidneyFunction, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(KidneyFunction, 0.75) AS DOUBLE) AS p75 FROM blood_panel) UNION ALL SELECT 'LiverEnzymes' AS "column", p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LiverEnzymes, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LiverEnzymes, 0.75) AS DOUBLE) AS p75 FROM blood_panel)
