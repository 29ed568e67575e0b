-- boxplot_stats: the expected result of the job of the same name, over the tables as views.
SELECT 'sample_id' AS "column", f.p25, f.p50, f.p75, (SELECT min(sample_id) FROM blood_panel WHERE sample_id >= f.lower) AS whisker_low, (SELECT max(sample_id) FROM blood_panel WHERE sample_id <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE sample_id < f.lower OR sample_id > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(sample_id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(sample_id, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(sample_id, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Age' AS "column", f.p25, f.p50, f.p75, (SELECT min(Age) FROM blood_panel WHERE Age >= f.lower) AS whisker_low, (SELECT max(Age) FROM blood_panel WHERE Age <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Age < f.lower OR Age > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Age, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Age, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Age, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'BMI' AS "column", f.p25, f.p50, f.p75, (SELECT min(BMI) FROM blood_panel WHERE BMI >= f.lower) AS whisker_low, (SELECT max(BMI) FROM blood_panel WHERE BMI <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE BMI < f.lower OR BMI > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BMI, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BMI, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(BMI, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Cholesterol' AS "column", f.p25, f.p50, f.p75, (SELECT min(Cholesterol) FROM blood_panel WHERE Cholesterol >= f.lower) AS whisker_low, (SELECT max(Cholesterol) FROM blood_panel WHERE Cholesterol <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Cholesterol < f.lower OR Cholesterol > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Cholesterol, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Cholesterol, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Cholesterol, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'BloodPressure' AS "column", f.p25, f.p50, f.p75, (SELECT min(BloodPressure) FROM blood_panel WHERE BloodPressure >= f.lower) AS whisker_low, (SELECT max(BloodPressure) FROM blood_panel WHERE BloodPressure <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE BloodPressure < f.lower OR BloodPressure > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(BloodPressure, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BloodPressure, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(BloodPressure, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'HeartRate' AS "column", f.p25, f.p50, f.p75, (SELECT min(HeartRate) FROM blood_panel WHERE HeartRate >= f.lower) AS whisker_low, (SELECT max(HeartRate) FROM blood_panel WHERE HeartRate <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE HeartRate < f.lower OR HeartRate > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HeartRate, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HeartRate, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(HeartRate, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Hemoglobin' AS "column", f.p25, f.p50, f.p75, (SELECT min(Hemoglobin) FROM blood_panel WHERE Hemoglobin >= f.lower) AS whisker_low, (SELECT max(Hemoglobin) FROM blood_panel WHERE Hemoglobin <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Hemoglobin < f.lower OR Hemoglobin > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Hemoglobin, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Hemoglobin, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Hemoglobin, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Glucose' AS "column", f.p25, f.p50, f.p75, (SELECT min(Glucose) FROM blood_panel WHERE Glucose >= f.lower) AS whisker_low, (SELECT max(Glucose) FROM blood_panel WHERE Glucose <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Glucose < f.lower OR Glucose > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Glucose, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Glucose, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Glucose, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'SmokingStatus' AS "column", f.p25, f.p50, f.p75, (SELECT min(SmokingStatus) FROM blood_panel WHERE SmokingStatus >= f.lower) AS whisker_low, (SELECT max(SmokingStatus) FROM blood_panel WHERE SmokingStatus <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE SmokingStatus < f.lower OR SmokingStatus > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(SmokingStatus, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(SmokingStatus, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(SmokingStatus, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'PhysicalActivity' AS "column", f.p25, f.p50, f.p75, (SELECT min(PhysicalActivity) FROM blood_panel WHERE PhysicalActivity >= f.lower) AS whisker_low, (SELECT max(PhysicalActivity) FROM blood_panel WHERE PhysicalActivity <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE PhysicalActivity < f.lower OR PhysicalActivity > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(PhysicalActivity, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(PhysicalActivity, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(PhysicalActivity, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'FamilyHistory' AS "column", f.p25, f.p50, f.p75, (SELECT min(FamilyHistory) FROM blood_panel WHERE FamilyHistory >= f.lower) AS whisker_low, (SELECT max(FamilyHistory) FROM blood_panel WHERE FamilyHistory <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE FamilyHistory < f.lower OR FamilyHistory > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(FamilyHistory, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(FamilyHistory, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(FamilyHistory, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'LDL' AS "column", f.p25, f.p50, f.p75, (SELECT min(LDL) FROM blood_panel WHERE LDL >= f.lower) AS whisker_low, (SELECT max(LDL) FROM blood_panel WHERE LDL <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE LDL < f.lower OR LDL > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LDL, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(LDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'HDL' AS "column", f.p25, f.p50, f.p75, (SELECT min(HDL) FROM blood_panel WHERE HDL >= f.lower) AS whisker_low, (SELECT max(HDL) FROM blood_panel WHERE HDL <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE HDL < f.lower OR HDL > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(HDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HDL, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(HDL, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Triglycerides' AS "column", f.p25, f.p50, f.p75, (SELECT min(Triglycerides) FROM blood_panel WHERE Triglycerides >= f.lower) AS whisker_low, (SELECT max(Triglycerides) FROM blood_panel WHERE Triglycerides <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Triglycerides < f.lower OR Triglycerides > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Triglycerides, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Triglycerides, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Triglycerides, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'CRP' AS "column", f.p25, f.p50, f.p75, (SELECT min(CRP) FROM blood_panel WHERE CRP >= f.lower) AS whisker_low, (SELECT max(CRP) FROM blood_panel WHERE CRP <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE CRP < f.lower OR CRP > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(CRP, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CRP, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(CRP, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'WhiteBloodCellCount' AS "column", f.p25, f.p50, f.p75, (SELECT min(WhiteBloodCellCount) FROM blood_panel WHERE WhiteBloodCellCount >= f.lower) AS whisker_low, (SELECT max(WhiteBloodCellCount) FROM blood_panel WHERE WhiteBloodCellCount <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE WhiteBloodCellCount < f.lower OR WhiteBloodCellCount > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(WhiteBloodCellCount, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(WhiteBloodCellCount, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(WhiteBloodCellCount, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Platelets' AS "column", f.p25, f.p50, f.p75, (SELECT min(Platelets) FROM blood_panel WHERE Platelets >= f.lower) AS whisker_low, (SELECT max(Platelets) FROM blood_panel WHERE Platelets <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Platelets < f.lower OR Platelets > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Platelets, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Platelets, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Platelets, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'VitaminD' AS "column", f.p25, f.p50, f.p75, (SELECT min(VitaminD) FROM blood_panel WHERE VitaminD >= f.lower) AS whisker_low, (SELECT max(VitaminD) FROM blood_panel WHERE VitaminD <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE VitaminD < f.lower OR VitaminD > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(VitaminD, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(VitaminD, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(VitaminD, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'Calcium' AS "column", f.p25, f.p50, f.p75, (SELECT min(Calcium) FROM blood_panel WHERE Calcium >= f.lower) AS whisker_low, (SELECT max(Calcium) FROM blood_panel WHERE Calcium <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE Calcium < f.lower OR Calcium > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(Calcium, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Calcium, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Calcium, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'KidneyFunction' AS "column", f.p25, f.p50, f.p75, (SELECT min(KidneyFunction) FROM blood_panel WHERE KidneyFunction >= f.lower) AS whisker_low, (SELECT max(KidneyFunction) FROM blood_panel WHERE KidneyFunction <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE KidneyFunction < f.lower OR KidneyFunction > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(KidneyFunction, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(KidneyFunction, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(KidneyFunction, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f UNION ALL SELECT 'LiverEnzymes' AS "column", f.p25, f.p50, f.p75, (SELECT min(LiverEnzymes) FROM blood_panel WHERE LiverEnzymes >= f.lower) AS whisker_low, (SELECT max(LiverEnzymes) FROM blood_panel WHERE LiverEnzymes <= f.upper) AS whisker_high, (SELECT count(*) FROM blood_panel WHERE LiverEnzymes < f.lower OR LiverEnzymes > f.upper) AS fliers FROM (SELECT p25, p50, p75, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM (SELECT CAST(quantile_cont(LiverEnzymes, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LiverEnzymes, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(LiverEnzymes, 0.75) AS DOUBLE) AS p75 FROM blood_panel)) f
