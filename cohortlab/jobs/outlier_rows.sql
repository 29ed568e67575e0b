-- outlier_rows: the expected result of the job of the same name, over the tables as views.
WITH f AS (SELECT quantile_cont(sample_id, 0.25) - 1.5 * (quantile_cont(sample_id, 0.75) - quantile_cont(sample_id, 0.25)) AS lo_sample_id, quantile_cont(sample_id, 0.75) + 1.5 * (quantile_cont(sample_id, 0.75) - quantile_cont(sample_id, 0.25)) AS hi_sample_id, quantile_cont(Age, 0.25) - 1.5 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS lo_Age, quantile_cont(Age, 0.75) + 1.5 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS hi_Age, quantile_cont(BMI, 0.25) - 1.5 * (quantile_cont(BMI, 0.75) - quantile_cont(BMI, 0.25)) AS lo_BMI, quantile_cont(BMI, 0.75) + 1.5 * (quantile_cont(BMI, 0.75) - quantile_cont(BMI, 0.25)) AS hi_BMI, quantile_cont(Cholesterol, 0.25) - 1.5 * (quantile_cont(Cholesterol, 0.75) - quantile_cont(Cholesterol, 0.25)) AS lo_Cholesterol, quantile_cont(Cholesterol, 0.75) + 1.5 * (quantile_cont(Cholesterol, 0.75) - quantile_cont(Cholesterol, 0.25)) AS hi_Cholesterol, quantile_cont(BloodPressure, 0.25) - 1.5 * (quantile_cont(BloodPressure, 0.75) - quantile_cont(BloodPressure, 0.25)) AS lo_BloodPressure, quantile_cont(BloodPressure, 0.75) + 1.5 * (quantile_cont(BloodPressure, 0.75) - quantile_cont(BloodPressure, 0.25)) AS hi_BloodPressure, quantile_cont(HeartRate, 0.25) - 1.5 * (quantile_cont(HeartRate, 0.75) - quantile_cont(HeartRate, 0.25)) AS lo_HeartRate, quantile_cont(HeartRate, 0.75) + 1.5 * (quantile_cont(HeartRate, 0.75) - quantile_cont(HeartRate, 0.25)) AS hi_HeartRate, quantile_cont(Hemoglobin, 0.25) - 1.5 * (quantile_cont(Hemoglobin, 0.75) - quantile_cont(Hemoglobin, 0.25)) AS lo_Hemoglobin, quantile_cont(Hemoglobin, 0.75) + 1.5 * (quantile_cont(Hemoglobin, 0.75) - quantile_cont(Hemoglobin, 0.25)) AS hi_Hemoglobin, quantile_cont(Glucose, 0.25) - 1.5 * (quantile_cont(Glucose, 0.75) - quantile_cont(Glucose, 0.25)) AS lo_Glucose, quantile_cont(Glucose, 0.75) + 1.5 * (quantile_cont(Glucose, 0.75) - quantile_cont(Glucose, 0.25)) AS hi_Glucose, quantile_cont(SmokingStatus, 0.25) - 1.5 * (quantile_cont(SmokingStatus, 0.75) - quantile_cont(SmokingStatus, 0.25)) AS lo_SmokingStatus, quantile_cont(SmokingStatus, 0.75) + 1.5 * (quantile_cont(SmokingStatus, 0.75) - quantile_cont(SmokingStatus, 0.25)) AS hi_SmokingStatus, quantile_cont(PhysicalActivity, 0.25) - 1.5 * (quantile_cont(PhysicalActivity, 0.75) - quantile_cont(PhysicalActivity, 0.25)) AS lo_PhysicalActivity, quantile_cont(PhysicalActivity, 0.75) + 1.5 * (quantile_cont(PhysicalActivity, 0.75) - quantile_cont(PhysicalActivity, 0.25)) AS hi_PhysicalActivity, quantile_cont(FamilyHistory, 0.25) - 1.5 * (quantile_cont(FamilyHistory, 0.75) - quantile_cont(FamilyHistory, 0.25)) AS lo_FamilyHistory, quantile_cont(FamilyHistory, 0.75) + 1.5 * (quantile_cont(FamilyHistory, 0.75) - quantile_cont(FamilyHistory, 0.25)) AS hi_FamilyHistory, quantile_cont(LDL, 0.25) - 1.5 * (quantile_cont(LDL, 0.75) - quantile_cont(LDL, 0.25)) AS lo_LDL, quantile_cont(LDL, 0.75) + 1.5 * (quantile_cont(LDL, 0.75) - quantile_cont(LDL, 0.25)) AS hi_LDL, quantile_cont(HDL, 0.25) - 1.5 * (quantile_cont(HDL, 0.75) - quantile_cont(HDL, 0.25)) AS lo_HDL, quantile_cont(HDL, 0.75) + 1.5 * (quantile_cont(HDL, 0.75) - quantile_cont(HDL, 0.25)) AS hi_HDL, quantile_cont(Triglycerides, 0.25) - 1.5 * (quantile_cont(Triglycerides, 0.75) - quantile_cont(Triglycerides, 0.25)) AS lo_Triglycerides, quantile_cont(Triglycerides, 0.75) + 1.5 * (quantile_cont(Triglycerides, 0.75) - quantile_cont(Triglycerides, 0.25)) AS hi_Triglycerides, quantile_cont(CRP, 0.25) - 1.5 * (quantile_cont(CRP, 0.75) - quantile_cont(CRP, 0.25)) AS lo_CRP, quantile_cont(CRP, 0.75) + 1.5 * (quantile_cont(CRP, 0.75) - quantile_cont(CRP, 0.25)) AS hi_CRP, quantile_cont(WhiteBloodCellCount, 0.25) - 1.5 * (quantile_cont(WhiteBloodCellCount, 0.75) - quantile_cont(WhiteBloodCellCount, 0.25)) AS lo_WhiteBloodCellCount, quantile_cont(WhiteBloodCellCount, 0.75) + 1.5 * (quantile_cont(WhiteBloodCellCount, 0.75) - quantile_cont(WhiteBloodCellCount, 0.25)) AS hi_WhiteBloodCellCount, quantile_cont(Platelets, 0.25) - 1.5 * (quantile_cont(Platelets, 0.75) - quantile_cont(Platelets, 0.25)) AS lo_Platelets, quantile_cont(Platelets, 0.75) + 1.5 * (quantile_cont(Platelets, 0.75) - quantile_cont(Platelets, 0.25)) AS hi_Platelets, quantile_cont(VitaminD, 0.25) - 1.5 * (quantile_cont(VitaminD, 0.75) - quantile_cont(VitaminD, 0.25)) AS lo_VitaminD, quantile_cont(VitaminD, 0.75) + 1.5 * (quantile_cont(VitaminD, 0.75) - quantile_cont(VitaminD, 0.25)) AS hi_VitaminD, quantile_cont(Calcium, 0.25) - 1.5 * (quantile_cont(Calcium, 0.75) - quantile_cont(Calcium, 0.25)) AS lo_Calcium, quantile_cont(Calcium, 0.75) + 1.5 * (quantile_cont(Calcium, 0.75) - quantile_cont(Calcium, 0.25)) AS hi_Calcium, quantile_cont(KidneyFunction, 0.25) - 1.5 * (quantile_cont(KidneyFunction, 0.75) - quantile_cont(KidneyFunction, 0.25)) AS lo_KidneyFunction, quantile_cont(KidneyFunction, 0.75) + 1.5 * (quantile_cont(KidneyFunction, 0.75) - quantile_cont(KidneyFunction, 0.25)) AS hi_KidneyFunction, quantile_cont(LiverEnzymes, 0.25) - 1.5 * (quantile_cont(LiverEnzymes, 0.75) - quantile_cont(LiverEnzymes, 0.25)) AS lo_LiverEnzymes, quantile_cont(LiverEnzymes, 0.75) + 1.5 * (quantile_cont(LiverEnzymes, 0.75) - quantile_cont(LiverEnzymes, 0.25)) AS hi_LiverEnzymes FROM blood_panel) SELECT sample_id, columns FROM (SELECT sample_id, list_filter([CASE WHEN sample_id < f.lo_sample_id OR sample_id > f.hi_sample_id THEN 'sample_id' END, CASE WHEN Age < f.lo_Age OR Age > f.hi_Age THEN 'Age' END, CASE WHEN BMI < f.lo_BMI OR BMI > f.hi_BMI THEN 'BMI' END, CASE WHEN Cholesterol < f.lo_Cholesterol OR Cholesterol > f.hi_Cholesterol THEN 'Cholesterol' END, CASE WHEN BloodPressure < f.lo_BloodPressure OR BloodPressure > f.hi_BloodPressure THEN 'BloodPressure' END, CASE WHEN HeartRate < f.lo_HeartRate OR HeartRate > f.hi_HeartRate THEN 'HeartRate' END, CASE WHEN Hemoglobin < f.lo_Hemoglobin OR Hemoglobin > f.hi_Hemoglobin THEN 'Hemoglobin' END, CASE WHEN Glucose < f.lo_Glucose OR Glucose > f.hi_Glucose THEN 'Glucose' END, CASE WHEN SmokingStatus < f.lo_SmokingStatus OR SmokingStatus > f.hi_SmokingStatus THEN 'SmokingStatus' END, CASE WHEN PhysicalActivity < f.lo_PhysicalActivity OR PhysicalActivity > f.hi_PhysicalActivity THEN 'PhysicalActivity' END, CASE WHEN FamilyHistory < f.lo_FamilyHistory OR FamilyHistory > f.hi_FamilyHistory THEN 'FamilyHistory' END, CASE WHEN LDL < f.lo_LDL OR LDL > f.hi_LDL THEN 'LDL' END, CASE WHEN HDL < f.lo_HDL OR HDL > f.hi_HDL THEN 'HDL' END, CASE WHEN Triglycerides < f.lo_Triglycerides OR Triglycerides > f.hi_Triglycerides THEN 'Triglycerides' END, CASE WHEN CRP < f.lo_CRP OR CRP > f.hi_CRP THEN 'CRP' END, CASE WHEN WhiteBloodCellCount < f.lo_WhiteBloodCellCount OR WhiteBloodCellCount > f.hi_WhiteBloodCellCount THEN 'WhiteBloodCellCount' END, CASE WHEN Platelets < f.lo_Platelets OR Platelets > f.hi_Platelets THEN 'Platelets' END, CASE WHEN VitaminD < f.lo_VitaminD OR VitaminD > f.hi_VitaminD THEN 'VitaminD' END, CASE WHEN Calcium < f.lo_Calcium OR Calcium > f.hi_Calcium THEN 'Calcium' END, CASE WHEN KidneyFunction < f.lo_KidneyFunction OR KidneyFunction > f.hi_KidneyFunction THEN 'KidneyFunction' END, CASE WHEN LiverEnzymes < f.lo_LiverEnzymes OR LiverEnzymes > f.hi_LiverEnzymes THEN 'LiverEnzymes' END], lambda x: x IS NOT NULL) AS columns FROM blood_panel, f) WHERE len(columns) > 0
