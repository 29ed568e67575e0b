-- describe_numeric: the expected result of the job of the same name, over the tables as views.
SELECT 'sample_id' AS "column", count(sample_id) AS count, avg(sample_id) AS mean, stddev_samp(sample_id) AS std, CAST(min(sample_id) AS DOUBLE) AS min, CAST(quantile_cont(sample_id, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(sample_id, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(sample_id, 0.75) AS DOUBLE) AS p75, CAST(max(sample_id) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Age' AS "column", count(Age) AS count, avg(Age) AS mean, stddev_samp(Age) AS std, CAST(min(Age) AS DOUBLE) AS min, CAST(quantile_cont(Age, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Age, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Age, 0.75) AS DOUBLE) AS p75, CAST(max(Age) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'BMI' AS "column", count(BMI) AS count, avg(BMI) AS mean, stddev_samp(BMI) AS std, CAST(min(BMI) AS DOUBLE) AS min, CAST(quantile_cont(BMI, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BMI, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(BMI, 0.75) AS DOUBLE) AS p75, CAST(max(BMI) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Cholesterol' AS "column", count(Cholesterol) AS count, avg(Cholesterol) AS mean, stddev_samp(Cholesterol) AS std, CAST(min(Cholesterol) AS DOUBLE) AS min, CAST(quantile_cont(Cholesterol, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Cholesterol, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Cholesterol, 0.75) AS DOUBLE) AS p75, CAST(max(Cholesterol) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'BloodPressure' AS "column", count(BloodPressure) AS count, avg(BloodPressure) AS mean, stddev_samp(BloodPressure) AS std, CAST(min(BloodPressure) AS DOUBLE) AS min, CAST(quantile_cont(BloodPressure, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(BloodPressure, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(BloodPressure, 0.75) AS DOUBLE) AS p75, CAST(max(BloodPressure) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'HeartRate' AS "column", count(HeartRate) AS count, avg(HeartRate) AS mean, stddev_samp(HeartRate) AS std, CAST(min(HeartRate) AS DOUBLE) AS min, CAST(quantile_cont(HeartRate, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HeartRate, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(HeartRate, 0.75) AS DOUBLE) AS p75, CAST(max(HeartRate) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Hemoglobin' AS "column", count(Hemoglobin) AS count, avg(Hemoglobin) AS mean, stddev_samp(Hemoglobin) AS std, CAST(min(Hemoglobin) AS DOUBLE) AS min, CAST(quantile_cont(Hemoglobin, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Hemoglobin, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Hemoglobin, 0.75) AS DOUBLE) AS p75, CAST(max(Hemoglobin) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Glucose' AS "column", count(Glucose) AS count, avg(Glucose) AS mean, stddev_samp(Glucose) AS std, CAST(min(Glucose) AS DOUBLE) AS min, CAST(quantile_cont(Glucose, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Glucose, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Glucose, 0.75) AS DOUBLE) AS p75, CAST(max(Glucose) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'SmokingStatus' AS "column", count(SmokingStatus) AS count, avg(SmokingStatus) AS mean, stddev_samp(SmokingStatus) AS std, CAST(min(SmokingStatus) AS DOUBLE) AS min, CAST(quantile_cont(SmokingStatus, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(SmokingStatus, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(SmokingStatus, 0.75) AS DOUBLE) AS p75, CAST(max(SmokingStatus) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'PhysicalActivity' AS "column", count(PhysicalActivity) AS count, avg(PhysicalActivity) AS mean, stddev_samp(PhysicalActivity) AS std, CAST(min(PhysicalActivity) AS DOUBLE) AS min, CAST(quantile_cont(PhysicalActivity, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(PhysicalActivity, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(PhysicalActivity, 0.75) AS DOUBLE) AS p75, CAST(max(PhysicalActivity) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'FamilyHistory' AS "column", count(FamilyHistory) AS count, avg(FamilyHistory) AS mean, stddev_samp(FamilyHistory) AS std, CAST(min(FamilyHistory) AS DOUBLE) AS min, CAST(quantile_cont(FamilyHistory, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(FamilyHistory, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(FamilyHistory, 0.75) AS DOUBLE) AS p75, CAST(max(FamilyHistory) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'LDL' AS "column", count(LDL) AS count, avg(LDL) AS mean, stddev_samp(LDL) AS std, CAST(min(LDL) AS DOUBLE) AS min, CAST(quantile_cont(LDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LDL, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(LDL, 0.75) AS DOUBLE) AS p75, CAST(max(LDL) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'HDL' AS "column", count(HDL) AS count, avg(HDL) AS mean, stddev_samp(HDL) AS std, CAST(min(HDL) AS DOUBLE) AS min, CAST(quantile_cont(HDL, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(HDL, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(HDL, 0.75) AS DOUBLE) AS p75, CAST(max(HDL) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Triglycerides' AS "column", count(Triglycerides) AS count, avg(Triglycerides) AS mean, stddev_samp(Triglycerides) AS std, CAST(min(Triglycerides) AS DOUBLE) AS min, CAST(quantile_cont(Triglycerides, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Triglycerides, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Triglycerides, 0.75) AS DOUBLE) AS p75, CAST(max(Triglycerides) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'CRP' AS "column", count(CRP) AS count, avg(CRP) AS mean, stddev_samp(CRP) AS std, CAST(min(CRP) AS DOUBLE) AS min, CAST(quantile_cont(CRP, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(CRP, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(CRP, 0.75) AS DOUBLE) AS p75, CAST(max(CRP) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'WhiteBloodCellCount' AS "column", count(WhiteBloodCellCount) AS count, avg(WhiteBloodCellCount) AS mean, stddev_samp(WhiteBloodCellCount) AS std, CAST(min(WhiteBloodCellCount) AS DOUBLE) AS min, CAST(quantile_cont(WhiteBloodCellCount, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(WhiteBloodCellCount, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(WhiteBloodCellCount, 0.75) AS DOUBLE) AS p75, CAST(max(WhiteBloodCellCount) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Platelets' AS "column", count(Platelets) AS count, avg(Platelets) AS mean, stddev_samp(Platelets) AS std, CAST(min(Platelets) AS DOUBLE) AS min, CAST(quantile_cont(Platelets, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Platelets, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Platelets, 0.75) AS DOUBLE) AS p75, CAST(max(Platelets) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'VitaminD' AS "column", count(VitaminD) AS count, avg(VitaminD) AS mean, stddev_samp(VitaminD) AS std, CAST(min(VitaminD) AS DOUBLE) AS min, CAST(quantile_cont(VitaminD, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(VitaminD, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(VitaminD, 0.75) AS DOUBLE) AS p75, CAST(max(VitaminD) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'Calcium' AS "column", count(Calcium) AS count, avg(Calcium) AS mean, stddev_samp(Calcium) AS std, CAST(min(Calcium) AS DOUBLE) AS min, CAST(quantile_cont(Calcium, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(Calcium, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(Calcium, 0.75) AS DOUBLE) AS p75, CAST(max(Calcium) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'KidneyFunction' AS "column", count(KidneyFunction) AS count, avg(KidneyFunction) AS mean, stddev_samp(KidneyFunction) AS std, CAST(min(KidneyFunction) AS DOUBLE) AS min, CAST(quantile_cont(KidneyFunction, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(KidneyFunction, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(KidneyFunction, 0.75) AS DOUBLE) AS p75, CAST(max(KidneyFunction) AS DOUBLE) AS max FROM blood_panel UNION ALL SELECT 'LiverEnzymes' AS "column", count(LiverEnzymes) AS count, avg(LiverEnzymes) AS mean, stddev_samp(LiverEnzymes) AS std, CAST(min(LiverEnzymes) AS DOUBLE) AS min, CAST(quantile_cont(LiverEnzymes, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(LiverEnzymes, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(LiverEnzymes, 0.75) AS DOUBLE) AS p75, CAST(max(LiverEnzymes) AS DOUBLE) AS max FROM blood_panel
