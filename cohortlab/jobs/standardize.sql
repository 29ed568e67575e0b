-- standardize: the expected result of the job of the same name, over the tables as views.
WITH m AS (SELECT median(Age) AS m_Age, median(BMI) AS m_BMI, median(Cholesterol) AS m_Cholesterol, median(BloodPressure) AS m_BloodPressure, median(HeartRate) AS m_HeartRate, median(Hemoglobin) AS m_Hemoglobin, median(Glucose) AS m_Glucose, median(SmokingStatus) AS m_SmokingStatus, median(PhysicalActivity) AS m_PhysicalActivity, median(FamilyHistory) AS m_FamilyHistory, median(LDL) AS m_LDL, median(HDL) AS m_HDL, median(Triglycerides) AS m_Triglycerides, median(CRP) AS m_CRP, median(WhiteBloodCellCount) AS m_WhiteBloodCellCount, median(Platelets) AS m_Platelets, median(VitaminD) AS m_VitaminD, median(Calcium) AS m_Calcium, median(KidneyFunction) AS m_KidneyFunction, median(LiverEnzymes) AS m_LiverEnzymes FROM blood_panel ), s AS (SELECT avg(coalesce(Age, m.m_Age)) AS a_Age, CASE WHEN stddev_pop(coalesce(Age, m.m_Age)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Age, m.m_Age)) END AS s_Age, avg(coalesce(BMI, m.m_BMI)) AS a_BMI, CASE WHEN stddev_pop(coalesce(BMI, m.m_BMI)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(BMI, m.m_BMI)) END AS s_BMI, avg(coalesce(Cholesterol, m.m_Cholesterol)) AS a_Cholesterol, CASE WHEN stddev_pop(coalesce(Cholesterol, m.m_Cholesterol)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Cholesterol, m.m_Cholesterol)) END AS s_Cholesterol, avg(coalesce(BloodPressure, m.m_BloodPressure)) AS a_BloodPressure, CASE WHEN stddev_pop(coalesce(BloodPressure, m.m_BloodPressure)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(BloodPressure, m.m_BloodPressure)) END AS s_BloodPressure, avg(coalesce(HeartRate, m.m_HeartRate)) AS a_HeartRate, CASE WHEN stddev_pop(coalesce(HeartRate, m.m_HeartRate)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(HeartRate, m.m_HeartRate)) END AS s_HeartRate, avg(coalesce(Hemoglobin, m.m_Hemoglobin)) AS a_Hemoglobin, CASE WHEN stddev_pop(coalesce(Hemoglobin, m.m_Hemoglobin)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Hemoglobin, m.m_Hemoglobin)) END AS s_Hemoglobin, avg(coalesce(Glucose, m.m_Glucose)) AS a_Glucose, CASE WHEN stddev_pop(coalesce(Glucose, m.m_Glucose)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Glucose, m.m_Glucose)) END AS s_Glucose, avg(coalesce(SmokingStatus, m.m_SmokingStatus)) AS a_SmokingStatus, CASE WHEN stddev_pop(coalesce(SmokingStatus, m.m_SmokingStatus)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(SmokingStatus, m.m_SmokingStatus)) END AS s_SmokingStatus, avg(coalesce(PhysicalActivity, m.m_PhysicalActivity)) AS a_PhysicalActivity, CASE WHEN stddev_pop(coalesce(PhysicalActivity, m.m_PhysicalActivity)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(PhysicalActivity, m.m_PhysicalActivity)) END AS s_PhysicalActivity, avg(coalesce(FamilyHistory, m.m_FamilyHistory)) AS a_FamilyHistory, CASE WHEN stddev_pop(coalesce(FamilyHistory, m.m_FamilyHistory)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(FamilyHistory, m.m_FamilyHistory)) END AS s_FamilyHistory, avg(coalesce(LDL, m.m_LDL)) AS a_LDL, CASE WHEN stddev_pop(coalesce(LDL, m.m_LDL)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(LDL, m.m_LDL)) END AS s_LDL, avg(coalesce(HDL, m.m_HDL)) AS a_HDL, CASE WHEN stddev_pop(coalesce(HDL, m.m_HDL)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(HDL, m.m_HDL)) END AS s_HDL, avg(coalesce(Triglycerides, m.m_Triglycerides)) AS a_Triglycerides, CASE WHEN stddev_pop(coalesce(Triglycerides, m.m_Triglycerides)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Triglycerides, m.m_Triglycerides)) END AS s_Triglycerides, avg(coalesce(CRP, m.m_CRP)) AS a_CRP, CASE WHEN stddev_pop(coalesce(CRP, m.m_CRP)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(CRP, m.m_CRP)) END AS s_CRP, avg(coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount)) AS a_WhiteBloodCellCount, CASE WHEN stddev_pop(coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount)) END AS s_WhiteBloodCellCount, avg(coalesce(Platelets, m.m_Platelets)) AS a_Platelets, CASE WHEN stddev_pop(coalesce(Platelets, m.m_Platelets)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Platelets, m.m_Platelets)) END AS s_Platelets, avg(coalesce(VitaminD, m.m_VitaminD)) AS a_VitaminD, CASE WHEN stddev_pop(coalesce(VitaminD, m.m_VitaminD)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(VitaminD, m.m_VitaminD)) END AS s_VitaminD, avg(coalesce(Calcium, m.m_Calcium)) AS a_Calcium, CASE WHEN stddev_pop(coalesce(Calcium, m.m_Calcium)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(Calcium, m.m_Calcium)) END AS s_Calcium, avg(coalesce(KidneyFunction, m.m_KidneyFunction)) AS a_KidneyFunction, CASE WHEN stddev_pop(coalesce(KidneyFunction, m.m_KidneyFunction)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(KidneyFunction, m.m_KidneyFunction)) END AS s_KidneyFunction, avg(coalesce(LiverEnzymes, m.m_LiverEnzymes)) AS a_LiverEnzymes, CASE WHEN stddev_pop(coalesce(LiverEnzymes, m.m_LiverEnzymes)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(LiverEnzymes, m.m_LiverEnzymes)) END AS s_LiverEnzymes FROM blood_panel, m ) SELECT sample_id, [(coalesce(Age, m.m_Age) - s.a_Age) / s.s_Age, (coalesce(BMI, m.m_BMI) - s.a_BMI) / s.s_BMI, (coalesce(Cholesterol, m.m_Cholesterol) - s.a_Cholesterol) / s.s_Cholesterol, (coalesce(BloodPressure, m.m_BloodPressure) - s.a_BloodPressure) / s.s_BloodPressure, (coalesce(HeartRate, m.m_HeartRate) - s.a_HeartRate) / s.s_HeartRate, (coalesce(Hemoglobin, m.m_Hemoglobin) - s.a_Hemoglobin) / s.s_Hemoglobin, (coalesce(Glucose, m.m_Glucose) - s.a_Glucose) / s.s_Glucose, (coalesce(SmokingStatus, m.m_SmokingStatus) - s.a_SmokingStatus) / s.s_SmokingStatus, (coalesce(PhysicalActivity, m.m_PhysicalActivity) - s.a_PhysicalActivity) / s.s_PhysicalActivity, (coalesce(FamilyHistory, m.m_FamilyHistory) - s.a_FamilyHistory) / s.s_FamilyHistory, (coalesce(LDL, m.m_LDL) - s.a_LDL) / s.s_LDL, (coalesce(HDL, m.m_HDL) - s.a_HDL) / s.s_HDL, (coalesce(Triglycerides, m.m_Triglycerides) - s.a_Triglycerides) / s.s_Triglycerides, (coalesce(CRP, m.m_CRP) - s.a_CRP) / s.s_CRP, (coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount) - s.a_WhiteBloodCellCount) / s.s_WhiteBloodCellCount, (coalesce(Platelets, m.m_Platelets) - s.a_Platelets) / s.s_Platelets, (coalesce(VitaminD, m.m_VitaminD) - s.a_VitaminD) / s.s_VitaminD, (coalesce(Calcium, m.m_Calcium) - s.a_Calcium) / s.s_Calcium, (coalesce(KidneyFunction, m.m_KidneyFunction) - s.a_KidneyFunction) / s.s_KidneyFunction, (coalesce(LiverEnzymes, m.m_LiverEnzymes) - s.a_LiverEnzymes) / s.s_LiverEnzymes] AS features FROM blood_panel, m, s
