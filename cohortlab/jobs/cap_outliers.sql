-- cap_outliers: the expected result of the job of the same name, over the tables as views.
WITH f AS (SELECT quantile_cont(Age, 0.25) - 1.5 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS lo_Age, quantile_cont(Age, 0.75) + 1.5 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS hi_Age, quantile_cont(BMI, 0.25) - 1.5 * (quantile_cont(BMI, 0.75) - quantile_cont(BMI, 0.25)) AS lo_BMI, quantile_cont(BMI, 0.75) + 1.5 * (quantile_cont(BMI, 0.75) - quantile_cont(BMI, 0.25)) AS hi_BMI, quantile_cont(Cholesterol, 0.25) - 1.5 * (quantile_cont(Cholesterol, 0.75) - quantile_cont(Cholesterol, 0.25)) AS lo_Cholesterol, quantile_cont(Cholesterol, 0.75) + 1.5 * (quantile_cont(Cholesterol, 0.75) - quantile_cont(Cholesterol, 0.25)) AS hi_Cholesterol, quantile_cont(BloodPressure, 0.25) - 1.5 * (quantile_cont(BloodPressure, 0.75) - quantile_cont(BloodPressure, 0.25)) AS lo_BloodPressure, quantile_cont(BloodPressure, 0.75) + 1.5 * (quantile_cont(BloodPressure, 0.75) - quantile_cont(BloodPressure, 0.25)) AS hi_BloodPressure, quantile_cont(HeartRate, 0.25) - 1.5 * (quantile_cont(HeartRate, 0.75) - quantile_cont(HeartRate, 0.25)) AS lo_HeartRate, quantile_cont(HeartRate, 0.75) + 1.5 * (quantile_cont(HeartRate, 0.75) - quantile_cont(HeartRate, 0.25)) AS hi_HeartRate, quantile_cont(Hemoglobin, 0.25) - 1.5 * (quantile_cont(Hemoglobin, 0.75) - quantile_cont(Hemoglobin, 0.25)) AS lo_Hemoglobin, quantile_cont(Hemoglobin, 0.75) + 1.5 * (quantile_cont(Hemoglobin, 0.75) - quantile_cont(Hemoglobin, 0.25)) AS hi_Hemoglobin, quantile_cont(Glucose, 0.25) - 1.5 * (quantile_cont(Glucose, 0.75) - quantile_cont(Glucose, 0.25)) AS lo_Glucose, quantile_cont(Glucose, 0.75) + 1.5 * (quantile_cont(Glucose, 0.75) - quantile_cont(Glucose, 0.25)) AS hi_Glucose, quantile_cont(SmokingStatus, 0.25) - 1.5 * (quantile_cont(SmokingStatus, 0.75) - quantile_cont(SmokingStatus, 0.25)) AS lo_SmokingStatus, quantile_cont(SmokingStatus, 0.75) + 1.5 * (quantile_cont(SmokingStatus, 0.75) - quantile_cont(SmokingStatus, 0.25)) AS hi_SmokingStatus, quantile_cont(PhysicalActivity, 0.25) - 1.5 * (quantile_cont(PhysicalActivity, 0.75) - quantile_cont(PhysicalActivity, 0.25)) AS lo_PhysicalActivity, quantile_cont(PhysicalActivity, 0.75) + 1.5 * (quantile_cont(PhysicalActivity, 0.75) - quantile_cont(PhysicalActivity, 0.25)) AS hi_PhysicalActivity, quantile_cont(FamilyHistory, 0.25) - 1.5 * (quantile_cont(FamilyHistory, 0.75) - quantile_cont(FamilyHistory, 0.25)) AS lo_FamilyHistory, quantile_cont(FamilyHistory, 0.75) + 1.5 * (quantile_cont(FamilyHistory, 0.75) - quantile_cont(FamilyHistory, 0.25)) AS hi_FamilyHistory, quantile_cont(LDL, 0.25) - 1.5 * (quantile_cont(LDL, 0.75) - quantile_cont(LDL, 0.25)) AS lo_LDL, quantile_cont(LDL, 0.75) + 1.5 * (quantile_cont(LDL, 0.75) - quantile_cont(LDL, 0.25)) AS hi_LDL, quantile_cont(HDL, 0.25) - 1.5 * (quantile_cont(HDL, 0.75) - quantile_cont(HDL, 0.25)) AS lo_HDL, quantile_cont(HDL, 0.75) + 1.5 * (quantile_cont(HDL, 0.75) - quantile_cont(HDL, 0.25)) AS hi_HDL, quantile_cont(Triglycerides, 0.25) - 1.5 * (quantile_cont(Triglycerides, 0.75) - quantile_cont(Triglycerides, 0.25)) AS lo_Triglycerides, quantile_cont(Triglycerides, 0.75) + 1.5 * (quantile_cont(Triglycerides, 0.75) - quantile_cont(Triglycerides, 0.25)) AS hi_Triglycerides, quantile_cont(CRP, 0.25) - 1.5 * (quantile_cont(CRP, 0.75) - quantile_cont(CRP, 0.25)) AS lo_CRP, quantile_cont(CRP, 0.75) + 1.5 * (quantile_cont(CRP, 0.75) - quantile_cont(CRP, 0.25)) AS hi_CRP, quantile_cont(WhiteBloodCellCount, 0.25) - 1.5 * (quantile_cont(WhiteBloodCellCount, 0.75) - quantile_cont(WhiteBloodCellCount, 0.25)) AS lo_WhiteBloodCellCount, quantile_cont(WhiteBloodCellCount, 0.75) + 1.5 * (quantile_cont(WhiteBloodCellCount, 0.75) - quantile_cont(WhiteBloodCellCount, 0.25)) AS hi_WhiteBloodCellCount, quantile_cont(Platelets, 0.25) - 1.5 * (quantile_cont(Platelets, 0.75) - quantile_cont(Platelets, 0.25)) AS lo_Platelets, quantile_cont(Platelets, 0.75) + 1.5 * (quantile_cont(Platelets, 0.75) - quantile_cont(Platelets, 0.25)) AS hi_Platelets, quantile_cont(VitaminD, 0.25) - 1.5 * (quantile_cont(VitaminD, 0.75) - quantile_cont(VitaminD, 0.25)) AS lo_VitaminD, quantile_cont(VitaminD, 0.75) + 1.5 * (quantile_cont(VitaminD, 0.75) - quantile_cont(VitaminD, 0.25)) AS hi_VitaminD, quantile_cont(Calcium, 0.25) - 1.5 * (quantile_cont(Calcium, 0.75) - quantile_cont(Calcium, 0.25)) AS lo_Calcium, quantile_cont(Calcium, 0.75) + 1.5 * (quantile_cont(Calcium, 0.75) - quantile_cont(Calcium, 0.25)) AS hi_Calcium, quantile_cont(KidneyFunction, 0.25) - 1.5 * (quantile_cont(KidneyFunction, 0.75) - quantile_cont(KidneyFunction, 0.25)) AS lo_KidneyFunction, quantile_cont(KidneyFunction, 0.75) + 1.5 * (quantile_cont(KidneyFunction, 0.75) - quantile_cont(KidneyFunction, 0.25)) AS hi_KidneyFunction, quantile_cont(LiverEnzymes, 0.25) - 1.5 * (quantile_cont(LiverEnzymes, 0.75) - quantile_cont(LiverEnzymes, 0.25)) AS lo_LiverEnzymes, quantile_cont(LiverEnzymes, 0.75) + 1.5 * (quantile_cont(LiverEnzymes, 0.75) - quantile_cont(LiverEnzymes, 0.25)) AS hi_LiverEnzymes FROM blood_panel) SELECT sample_id, CASE WHEN Age < f.lo_Age THEN f.lo_Age WHEN Age > f.hi_Age THEN f.hi_Age ELSE Age END AS Age, CASE WHEN BMI < f.lo_BMI THEN f.lo_BMI WHEN BMI > f.hi_BMI THEN f.hi_BMI ELSE BMI END AS BMI, CASE WHEN Cholesterol < f.lo_Cholesterol THEN f.lo_Cholesterol WHEN Cholesterol > f.hi_Cholesterol THEN f.hi_Cholesterol ELSE Cholesterol END AS Cholesterol, CASE WHEN BloodPressure < f.lo_BloodPressure THEN f.lo_BloodPressure WHEN BloodPressure > f.hi_BloodPressure THEN f.hi_BloodPressure ELSE BloodPressure END AS BloodPressure, CASE WHEN HeartRate < f.lo_HeartRate THEN f.lo_HeartRate WHEN HeartRate > f.hi_HeartRate THEN f.hi_HeartRate ELSE HeartRate END AS HeartRate, CASE WHEN Hemoglobin < f.lo_Hemoglobin THEN f.lo_Hemoglobin WHEN Hemoglobin > f.hi_Hemoglobin THEN f.hi_Hemoglobin ELSE Hemoglobin END AS Hemoglobin, CASE WHEN Glucose < f.lo_Glucose THEN f.lo_Glucose WHEN Glucose > f.hi_Glucose THEN f.hi_Glucose ELSE Glucose END AS Glucose, CASE WHEN SmokingStatus < f.lo_SmokingStatus THEN f.lo_SmokingStatus WHEN SmokingStatus > f.hi_SmokingStatus THEN f.hi_SmokingStatus ELSE SmokingStatus END AS SmokingStatus, CASE WHEN PhysicalActivity < f.lo_PhysicalActivity THEN f.lo_PhysicalActivity WHEN PhysicalActivity > f.hi_PhysicalActivity THEN f.hi_PhysicalActivity ELSE PhysicalActivity END AS PhysicalActivity, CASE WHEN FamilyHistory < f.lo_FamilyHistory THEN f.lo_FamilyHistory WHEN FamilyHistory > f.hi_FamilyHistory THEN f.hi_FamilyHistory ELSE FamilyHistory END AS FamilyHistory, CASE WHEN LDL < f.lo_LDL THEN f.lo_LDL WHEN LDL > f.hi_LDL THEN f.hi_LDL ELSE LDL END AS LDL, CASE WHEN HDL < f.lo_HDL THEN f.lo_HDL WHEN HDL > f.hi_HDL THEN f.hi_HDL ELSE HDL END AS HDL, CASE WHEN Triglycerides < f.lo_Triglycerides THEN f.lo_Triglycerides WHEN Triglycerides > f.hi_Triglycerides THEN f.hi_Triglycerides ELSE Triglycerides END AS Triglycerides, CASE WHEN CRP < f.lo_CRP THEN f.lo_CRP WHEN CRP > f.hi_CRP THEN f.hi_CRP ELSE CRP END AS CRP, CASE WHEN WhiteBloodCellCount < f.lo_WhiteBloodCellCount THEN f.lo_WhiteBloodCellCount WHEN WhiteBloodCellCount > f.hi_WhiteBloodCellCount THEN f.hi_WhiteBloodCellCount ELSE WhiteBloodCellCount END AS WhiteBloodCellCount, CASE WHEN Platelets < f.lo_Platelets THEN f.lo_Platelets WHEN Platelets > f.hi_Platelets THEN f.hi_Platelets ELSE Platelets END AS Platelets, CASE WHEN VitaminD < f.lo_VitaminD THEN f.lo_VitaminD WHEN VitaminD > f.hi_VitaminD THEN f.hi_VitaminD ELSE VitaminD END AS VitaminD, CASE WHEN Calcium < f.lo_Calcium THEN f.lo_Calcium WHEN Calcium > f.hi_Calcium THEN f.hi_Calcium ELSE Calcium END AS Calcium, CASE WHEN KidneyFunction < f.lo_KidneyFunction THEN f.lo_KidneyFunction WHEN KidneyFunction > f.hi_KidneyFunction THEN f.hi_KidneyFunction ELSE KidneyFunction END AS KidneyFunction, CASE WHEN LiverEnzymes < f.lo_LiverEnzymes THEN f.lo_LiverEnzymes WHEN LiverEnzymes > f.hi_LiverEnzymes THEN f.hi_LiverEnzymes ELSE LiverEnzymes END AS LiverEnzymes, Class, split FROM blood_panel, f
