-- assemble_features: the expected result of the job of the same name, over the tables as views.
WITH m AS (SELECT median(Age) AS m_Age, median(BMI) AS m_BMI, median(Cholesterol) AS m_Cholesterol, median(BloodPressure) AS m_BloodPressure, median(HeartRate) AS m_HeartRate, median(Hemoglobin) AS m_Hemoglobin, median(Glucose) AS m_Glucose, median(SmokingStatus) AS m_SmokingStatus, median(PhysicalActivity) AS m_PhysicalActivity, median(FamilyHistory) AS m_FamilyHistory, median(LDL) AS m_LDL, median(HDL) AS m_HDL, median(Triglycerides) AS m_Triglycerides, median(CRP) AS m_CRP, median(WhiteBloodCellCount) AS m_WhiteBloodCellCount, median(Platelets) AS m_Platelets, median(VitaminD) AS m_VitaminD, median(Calcium) AS m_Calcium, median(KidneyFunction) AS m_KidneyFunction, median(LiverEnzymes) AS m_LiverEnzymes FROM blood_panel) SELECT sample_id, [coalesce(Age, m.m_Age), coalesce(BMI, m.m_BMI), coalesce(Cholesterol, m.m_Cholesterol), coalesce(BloodPressure, m.m_BloodPressure), coalesce(HeartRate, m.m_HeartRate), coalesce(Hemoglobin, m.m_Hemoglobin), coalesce(Glucose, m.m_Glucose), coalesce(SmokingStatus, m.m_SmokingStatus), coalesce(PhysicalActivity, m.m_PhysicalActivity), coalesce(FamilyHistory, m.m_FamilyHistory), coalesce(LDL, m.m_LDL), coalesce(HDL, m.m_HDL), coalesce(Triglycerides, m.m_Triglycerides), coalesce(CRP, m.m_CRP), coalesce(WhiteBloodCellCount, m.m_WhiteBloodCellCount), coalesce(Platelets, m.m_Platelets), coalesce(VitaminD, m.m_VitaminD), coalesce(Calcium, m.m_Calcium), coalesce(KidneyFunction, m.m_KidneyFunction), coalesce(LiverEnzymes, m.m_LiverEnzymes)] AS features FROM blood_panel, m
