-- outlier_counts: the expected result of the job of the same name, over the tables as views.
SELECT 'sample_id' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE sample_id < f.lower OR sample_id > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(sample_id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(sample_id, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Age' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Age < f.lower OR Age > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Age, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Age, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'BMI' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE BMI < f.lower OR BMI > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BMI, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BMI, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Cholesterol' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Cholesterol < f.lower OR Cholesterol > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Cholesterol, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Cholesterol, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'BloodPressure' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE BloodPressure < f.lower OR BloodPressure > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BloodPressure, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BloodPressure, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'HeartRate' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE HeartRate < f.lower OR HeartRate > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HeartRate, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HeartRate, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Hemoglobin' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Hemoglobin < f.lower OR Hemoglobin > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Hemoglobin, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Hemoglobin, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Glucose' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Glucose < f.lower OR Glucose > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Glucose, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Glucose, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'SmokingStatus' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE SmokingStatus < f.lower OR SmokingStatus > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(SmokingStatus, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(SmokingStatus, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'PhysicalActivity' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE PhysicalActivity < f.lower OR PhysicalActivity > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(PhysicalActivity, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(PhysicalActivity, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'FamilyHistory' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE FamilyHistory < f.lower OR FamilyHistory > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(FamilyHistory, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(FamilyHistory, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'LDL' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE LDL < f.lower OR LDL > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'HDL' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE HDL < f.lower OR HDL > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Triglycerides' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Triglycerides < f.lower OR Triglycerides > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Triglycerides, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Triglycerides, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'CRP' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE CRP < f.lower OR CRP > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(CRP, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CRP, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'WhiteBloodCellCount' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE WhiteBloodCellCount < f.lower OR WhiteBloodCellCount > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(WhiteBloodCellCount, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(WhiteBloodCellCount, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Platelets' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Platelets < f.lower OR Platelets > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Platelets, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Platelets, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'VitaminD' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE VitaminD < f.lower OR VitaminD > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(VitaminD, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(VitaminD, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Calcium' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE Calcium < f.lower OR Calcium > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Calcium, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Calcium, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'KidneyFunction' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE KidneyFunction < f.lower OR KidneyFunction > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(KidneyFunction, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(KidneyFunction, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'LiverEnzymes' AS "column", f.lower, f.upper, (SELECT count(*) FROM blood_panel WHERE LiverEnzymes < f.lower OR LiverEnzymes > f.upper) AS outliers FROM (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LiverEnzymes, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LiverEnzymes, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f
