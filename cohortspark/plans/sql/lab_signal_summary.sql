-- Per admission, min, max, mean, sample std and strict abnormal flag of the 21 labs.
WITH v AS ({{lab_values}}),
long AS (
  SELECT subject_id, hadm_id, label, min(valuenum) AS min_, max(valuenum) AS max_, avg(valuenum) AS mean_,
         stddev_samp(valuenum) AS std_, max(CASE WHEN label = 'Hemoglobin' THEN CASE WHEN valuenum < 12.0 THEN 1 ELSE 0 END WHEN label = 'Hematocrit' THEN CASE WHEN valuenum < 36.0 THEN 1 ELSE 0 END WHEN label = 'WBC' THEN CASE WHEN valuenum < 4.0 OR valuenum > 11.0 THEN 1 ELSE 0 END WHEN label = 'Platelet Count' THEN CASE WHEN valuenum < 150.0 OR valuenum > 450.0 THEN 1 ELSE 0 END WHEN label = 'Sodium' THEN CASE WHEN valuenum < 135.0 OR valuenum > 145.0 THEN 1 ELSE 0 END WHEN label = 'Potassium' THEN CASE WHEN valuenum < 3.5 OR valuenum > 5.0 THEN 1 ELSE 0 END WHEN label = 'Chloride' THEN CASE WHEN valuenum < 98.0 OR valuenum > 107.0 THEN 1 ELSE 0 END WHEN label = 'Calcium' THEN CASE WHEN valuenum < 8.5 OR valuenum > 10.5 THEN 1 ELSE 0 END WHEN label = 'Magnesium' THEN CASE WHEN valuenum < 1.7 OR valuenum > 2.2 THEN 1 ELSE 0 END WHEN label = 'Glucose' THEN CASE WHEN valuenum < 70.0 OR valuenum > 140.0 THEN 1 ELSE 0 END WHEN label = 'INR' THEN CASE WHEN valuenum > 1.2 THEN 1 ELSE 0 END WHEN label = 'PT' THEN CASE WHEN valuenum > 15.0 THEN 1 ELSE 0 END WHEN label = 'aPTT' THEN CASE WHEN valuenum > 40.0 THEN 1 ELSE 0 END WHEN label = 'Creatinine' THEN CASE WHEN valuenum > 1.3 THEN 1 ELSE 0 END WHEN label = 'BUN' THEN CASE WHEN valuenum > 20.0 THEN 1 ELSE 0 END WHEN label = 'Troponin' THEN CASE WHEN valuenum > 0.04 THEN 1 ELSE 0 END WHEN label = 'CK-MB' THEN CASE WHEN valuenum > 5.0 THEN 1 ELSE 0 END WHEN label = 'BNP' THEN CASE WHEN valuenum > 100.0 THEN 1 ELSE 0 END WHEN label = 'NT-proBNP' THEN CASE WHEN valuenum > 125.0 THEN 1 ELSE 0 END WHEN label = 'Lactate' THEN CASE WHEN valuenum > 2.0 THEN 1 ELSE 0 END WHEN label = 'CRP' THEN CASE WHEN valuenum > 5.0 THEN 1 ELSE 0 END ELSE 0 END) AS ab_
  FROM v GROUP BY subject_id, hadm_id, label)
SELECT subject_id, hadm_id,
  max(min_) FILTER (WHERE label = 'Hemoglobin') AS Hemoglobin_min,
  max(max_) FILTER (WHERE label = 'Hemoglobin') AS Hemoglobin_max,
  max(mean_) FILTER (WHERE label = 'Hemoglobin') AS Hemoglobin_mean,
  max(std_) FILTER (WHERE label = 'Hemoglobin') AS Hemoglobin_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Hemoglobin'), 0) AS INTEGER) AS Hemoglobin_abnormal,
  max(min_) FILTER (WHERE label = 'Hematocrit') AS Hematocrit_min,
  max(max_) FILTER (WHERE label = 'Hematocrit') AS Hematocrit_max,
  max(mean_) FILTER (WHERE label = 'Hematocrit') AS Hematocrit_mean,
  max(std_) FILTER (WHERE label = 'Hematocrit') AS Hematocrit_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Hematocrit'), 0) AS INTEGER) AS Hematocrit_abnormal,
  max(min_) FILTER (WHERE label = 'WBC') AS WBC_min,
  max(max_) FILTER (WHERE label = 'WBC') AS WBC_max,
  max(mean_) FILTER (WHERE label = 'WBC') AS WBC_mean,
  max(std_) FILTER (WHERE label = 'WBC') AS WBC_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'WBC'), 0) AS INTEGER) AS WBC_abnormal,
  max(min_) FILTER (WHERE label = 'Platelet Count') AS Platelet_Count_min,
  max(max_) FILTER (WHERE label = 'Platelet Count') AS Platelet_Count_max,
  max(mean_) FILTER (WHERE label = 'Platelet Count') AS Platelet_Count_mean,
  max(std_) FILTER (WHERE label = 'Platelet Count') AS Platelet_Count_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Platelet Count'), 0) AS INTEGER) AS Platelet_Count_abnormal,
  max(min_) FILTER (WHERE label = 'Sodium') AS Sodium_min,
  max(max_) FILTER (WHERE label = 'Sodium') AS Sodium_max,
  max(mean_) FILTER (WHERE label = 'Sodium') AS Sodium_mean,
  max(std_) FILTER (WHERE label = 'Sodium') AS Sodium_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Sodium'), 0) AS INTEGER) AS Sodium_abnormal,
  max(min_) FILTER (WHERE label = 'Potassium') AS Potassium_min,
  max(max_) FILTER (WHERE label = 'Potassium') AS Potassium_max,
  max(mean_) FILTER (WHERE label = 'Potassium') AS Potassium_mean,
  max(std_) FILTER (WHERE label = 'Potassium') AS Potassium_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Potassium'), 0) AS INTEGER) AS Potassium_abnormal,
  max(min_) FILTER (WHERE label = 'Chloride') AS Chloride_min,
  max(max_) FILTER (WHERE label = 'Chloride') AS Chloride_max,
  max(mean_) FILTER (WHERE label = 'Chloride') AS Chloride_mean,
  max(std_) FILTER (WHERE label = 'Chloride') AS Chloride_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Chloride'), 0) AS INTEGER) AS Chloride_abnormal,
  max(min_) FILTER (WHERE label = 'Calcium') AS Calcium_min,
  max(max_) FILTER (WHERE label = 'Calcium') AS Calcium_max,
  max(mean_) FILTER (WHERE label = 'Calcium') AS Calcium_mean,
  max(std_) FILTER (WHERE label = 'Calcium') AS Calcium_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Calcium'), 0) AS INTEGER) AS Calcium_abnormal,
  max(min_) FILTER (WHERE label = 'Magnesium') AS Magnesium_min,
  max(max_) FILTER (WHERE label = 'Magnesium') AS Magnesium_max,
  max(mean_) FILTER (WHERE label = 'Magnesium') AS Magnesium_mean,
  max(std_) FILTER (WHERE label = 'Magnesium') AS Magnesium_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Magnesium'), 0) AS INTEGER) AS Magnesium_abnormal,
  max(min_) FILTER (WHERE label = 'Glucose') AS Glucose_min,
  max(max_) FILTER (WHERE label = 'Glucose') AS Glucose_max,
  max(mean_) FILTER (WHERE label = 'Glucose') AS Glucose_mean,
  max(std_) FILTER (WHERE label = 'Glucose') AS Glucose_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Glucose'), 0) AS INTEGER) AS Glucose_abnormal,
  max(min_) FILTER (WHERE label = 'INR') AS INR_min,
  max(max_) FILTER (WHERE label = 'INR') AS INR_max,
  max(mean_) FILTER (WHERE label = 'INR') AS INR_mean,
  max(std_) FILTER (WHERE label = 'INR') AS INR_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'INR'), 0) AS INTEGER) AS INR_abnormal,
  max(min_) FILTER (WHERE label = 'PT') AS PT_min,
  max(max_) FILTER (WHERE label = 'PT') AS PT_max,
  max(mean_) FILTER (WHERE label = 'PT') AS PT_mean,
  max(std_) FILTER (WHERE label = 'PT') AS PT_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'PT'), 0) AS INTEGER) AS PT_abnormal,
  max(min_) FILTER (WHERE label = 'aPTT') AS aPTT_min,
  max(max_) FILTER (WHERE label = 'aPTT') AS aPTT_max,
  max(mean_) FILTER (WHERE label = 'aPTT') AS aPTT_mean,
  max(std_) FILTER (WHERE label = 'aPTT') AS aPTT_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'aPTT'), 0) AS INTEGER) AS aPTT_abnormal,
  max(min_) FILTER (WHERE label = 'Creatinine') AS Creatinine_min,
  max(max_) FILTER (WHERE label = 'Creatinine') AS Creatinine_max,
  max(mean_) FILTER (WHERE label = 'Creatinine') AS Creatinine_mean,
  max(std_) FILTER (WHERE label = 'Creatinine') AS Creatinine_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Creatinine'), 0) AS INTEGER) AS Creatinine_abnormal,
  max(min_) FILTER (WHERE label = 'BUN') AS BUN_min,
  max(max_) FILTER (WHERE label = 'BUN') AS BUN_max,
  max(mean_) FILTER (WHERE label = 'BUN') AS BUN_mean,
  max(std_) FILTER (WHERE label = 'BUN') AS BUN_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'BUN'), 0) AS INTEGER) AS BUN_abnormal,
  max(min_) FILTER (WHERE label = 'Troponin') AS Troponin_min,
  max(max_) FILTER (WHERE label = 'Troponin') AS Troponin_max,
  max(mean_) FILTER (WHERE label = 'Troponin') AS Troponin_mean,
  max(std_) FILTER (WHERE label = 'Troponin') AS Troponin_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Troponin'), 0) AS INTEGER) AS Troponin_abnormal,
  max(min_) FILTER (WHERE label = 'CK-MB') AS CK_MB_min,
  max(max_) FILTER (WHERE label = 'CK-MB') AS CK_MB_max,
  max(mean_) FILTER (WHERE label = 'CK-MB') AS CK_MB_mean,
  max(std_) FILTER (WHERE label = 'CK-MB') AS CK_MB_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'CK-MB'), 0) AS INTEGER) AS CK_MB_abnormal,
  max(min_) FILTER (WHERE label = 'BNP') AS BNP_min,
  max(max_) FILTER (WHERE label = 'BNP') AS BNP_max,
  max(mean_) FILTER (WHERE label = 'BNP') AS BNP_mean,
  max(std_) FILTER (WHERE label = 'BNP') AS BNP_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'BNP'), 0) AS INTEGER) AS BNP_abnormal,
  max(min_) FILTER (WHERE label = 'NT-proBNP') AS NT_proBNP_min,
  max(max_) FILTER (WHERE label = 'NT-proBNP') AS NT_proBNP_max,
  max(mean_) FILTER (WHERE label = 'NT-proBNP') AS NT_proBNP_mean,
  max(std_) FILTER (WHERE label = 'NT-proBNP') AS NT_proBNP_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'NT-proBNP'), 0) AS INTEGER) AS NT_proBNP_abnormal,
  max(min_) FILTER (WHERE label = 'Lactate') AS Lactate_min,
  max(max_) FILTER (WHERE label = 'Lactate') AS Lactate_max,
  max(mean_) FILTER (WHERE label = 'Lactate') AS Lactate_mean,
  max(std_) FILTER (WHERE label = 'Lactate') AS Lactate_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Lactate'), 0) AS INTEGER) AS Lactate_abnormal,
  max(min_) FILTER (WHERE label = 'CRP') AS CRP_min,
  max(max_) FILTER (WHERE label = 'CRP') AS CRP_max,
  max(mean_) FILTER (WHERE label = 'CRP') AS CRP_mean,
  max(std_) FILTER (WHERE label = 'CRP') AS CRP_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'CRP'), 0) AS INTEGER) AS CRP_abnormal
FROM long GROUP BY subject_id, hadm_id
