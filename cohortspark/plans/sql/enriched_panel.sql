-- The spine left-joined to the lab and vital summaries.
WITH s AS ({{episode_spine}}), l AS ({{lab_signal_summary}}), v AS ({{vital_signal_summary}})
SELECT s.*,
  l.Hemoglobin_min,
  l.Hemoglobin_max,
  l.Hemoglobin_mean,
  l.Hemoglobin_std,
  l.Hemoglobin_abnormal,
  l.Hematocrit_min,
  l.Hematocrit_max,
  l.Hematocrit_mean,
  l.Hematocrit_std,
  l.Hematocrit_abnormal,
  l.WBC_min,
  l.WBC_max,
  l.WBC_mean,
  l.WBC_std,
  l.WBC_abnormal,
  l.Platelet_Count_min,
  l.Platelet_Count_max,
  l.Platelet_Count_mean,
  l.Platelet_Count_std,
  l.Platelet_Count_abnormal,
  l.Sodium_min,
  l.Sodium_max,
  l.Sodium_mean,
  l.Sodium_std,
  l.Sodium_abnormal,
  l.Potassium_min,
  l.Potassium_max,
  l.Potassium_mean,
  l.Potassium_std,
  l.Potassium_abnormal,
  l.Chloride_min,
  l.Chloride_max,
  l.Chloride_mean,
  l.Chloride_std,
  l.Chloride_abnormal,
  l.Calcium_min,
  l.Calcium_max,
  l.Calcium_mean,
  l.Calcium_std,
  l.Calcium_abnormal,
  l.Magnesium_min,
  l.Magnesium_max,
  l.Magnesium_mean,
  l.Magnesium_std,
  l.Magnesium_abnormal,
  l.Glucose_min,
  l.Glucose_max,
  l.Glucose_mean,
  l.Glucose_std,
  l.Glucose_abnormal,
  l.INR_min,
  l.INR_max,
  l.INR_mean,
  l.INR_std,
  l.INR_abnormal,
  l.PT_min,
  l.PT_max,
  l.PT_mean,
  l.PT_std,
  l.PT_abnormal,
  l.aPTT_min,
  l.aPTT_max,
  l.aPTT_mean,
  l.aPTT_std,
  l.aPTT_abnormal,
  l.Creatinine_min,
  l.Creatinine_max,
  l.Creatinine_mean,
  l.Creatinine_std,
  l.Creatinine_abnormal,
  l.BUN_min,
  l.BUN_max,
  l.BUN_mean,
  l.BUN_std,
  l.BUN_abnormal,
  l.Troponin_min,
  l.Troponin_max,
  l.Troponin_mean,
  l.Troponin_std,
  l.Troponin_abnormal,
  l.CK_MB_min,
  l.CK_MB_max,
  l.CK_MB_mean,
  l.CK_MB_std,
  l.CK_MB_abnormal,
  l.BNP_min,
  l.BNP_max,
  l.BNP_mean,
  l.BNP_std,
  l.BNP_abnormal,
  l.NT_proBNP_min,
  l.NT_proBNP_max,
  l.NT_proBNP_mean,
  l.NT_proBNP_std,
  l.NT_proBNP_abnormal,
  l.Lactate_min,
  l.Lactate_max,
  l.Lactate_mean,
  l.Lactate_std,
  l.Lactate_abnormal,
  l.CRP_min,
  l.CRP_max,
  l.CRP_mean,
  l.CRP_std,
  l.CRP_abnormal,
  v.Heart_Rate_min,
  v.Heart_Rate_max,
  v.Heart_Rate_mean,
  v.Heart_Rate_std,
  v.Heart_Rate_abnormal,
  v.Respiratory_Rate_min,
  v.Respiratory_Rate_max,
  v.Respiratory_Rate_mean,
  v.Respiratory_Rate_std,
  v.Respiratory_Rate_abnormal,
  v.SpO2_min,
  v.SpO2_max,
  v.SpO2_mean,
  v.SpO2_std,
  v.SpO2_abnormal,
  v.Temperature_Celsius_min,
  v.Temperature_Celsius_max,
  v.Temperature_Celsius_mean,
  v.Temperature_Celsius_std,
  v.Temperature_Celsius_abnormal,
  v.Non_Invasive_Blood_Pressure_systolic_min,
  v.Non_Invasive_Blood_Pressure_systolic_max,
  v.Non_Invasive_Blood_Pressure_systolic_mean,
  v.Non_Invasive_Blood_Pressure_systolic_std,
  v.Non_Invasive_Blood_Pressure_systolic_abnormal,
  v.Non_Invasive_Blood_Pressure_diastolic_min,
  v.Non_Invasive_Blood_Pressure_diastolic_max,
  v.Non_Invasive_Blood_Pressure_diastolic_mean,
  v.Non_Invasive_Blood_Pressure_diastolic_std,
  v.Non_Invasive_Blood_Pressure_diastolic_abnormal,
  v.Non_Invasive_Blood_Pressure_mean_min,
  v.Non_Invasive_Blood_Pressure_mean_max,
  v.Non_Invasive_Blood_Pressure_mean_mean,
  v.Non_Invasive_Blood_Pressure_mean_std,
  v.Non_Invasive_Blood_Pressure_mean_abnormal
FROM s LEFT JOIN l ON s.subject_id = l.subject_id AND s.hadm_id = l.hadm_id
LEFT JOIN v ON s.subject_id = v.subject_id AND s.hadm_id = v.hadm_id
