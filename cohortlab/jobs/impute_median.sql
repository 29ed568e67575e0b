-- impute_median: the expected result of the job of the same name, over the tables as views.
SELECT sample_id, coalesce(Age, (SELECT median(Age) FROM blood_panel)) AS Age, coalesce(BMI, (SELECT median(BMI) FROM blood_panel)) AS BMI, coalesce(Cholesterol, (SELECT median(Cholesterol) FROM blood_panel)) AS Cholesterol, coalesce(BloodPressure, (SELECT median(BloodPressure) FROM blood_panel)) AS BloodPressure, coalesce(HeartRate, (SELECT median(HeartRate) FROM blood_panel)) AS HeartRate, coalesce(Hemoglobin, (SELECT median(Hemoglobin) FROM blood_panel)) AS Hemoglobin, coalesce(Glucose, (SELECT median(Glucose) FROM blood_panel)) AS Glucose, coalesce(SmokingStatus, (SELECT median(SmokingStatus) FROM blood_panel)) AS SmokingStatus, coalesce(PhysicalActivity, (SELECT median(PhysicalActivity) FROM blood_panel)) AS PhysicalActivity, coalesce(FamilyHistory, (SELECT median(FamilyHistory) FROM blood_panel)) AS FamilyHistory, coalesce(LDL, (SELECT median(LDL) FROM blood_panel)) AS LDL, coalesce(HDL, (SELECT median(HDL) FROM blood_panel)) AS HDL, coalesce(Triglycerides, (SELECT median(Triglycerides) FROM blood_panel)) AS Triglycerides, coalesce(CRP, (SELECT median(CRP) FROM blood_panel)) AS CRP, coalesce(WhiteBloodCellCount, (SELECT median(WhiteBloodCellCount) FROM blood_panel)) AS WhiteBloodCellCount, coalesce(Platelets, (SELECT median(Platelets) FROM blood_panel)) AS Platelets, coalesce(VitaminD, (SELECT median(VitaminD) FROM blood_panel)) AS VitaminD, coalesce(Calcium, (SELECT median(Calcium) FROM blood_panel)) AS Calcium, coalesce(KidneyFunction, (SELECT median(KidneyFunction) FROM blood_panel)) AS KidneyFunction, coalesce(LiverEnzymes, (SELECT median(LiverEnzymes) FROM blood_panel)) AS LiverEnzymes FROM blood_panel
