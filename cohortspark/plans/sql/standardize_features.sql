-- Z-scores of the 21 lab means with population std (scale 1 when 0 or undefined).
SELECT subject_id, hadm_id,
  (Hemoglobin_mean - coalesce(avg(Hemoglobin_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Hemoglobin_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Hemoglobin_mean) OVER () END AS Hemoglobin_mean,
  (Hematocrit_mean - coalesce(avg(Hematocrit_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Hematocrit_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Hematocrit_mean) OVER () END AS Hematocrit_mean,
  (WBC_mean - coalesce(avg(WBC_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(WBC_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(WBC_mean) OVER () END AS WBC_mean,
  (Platelet_Count_mean - coalesce(avg(Platelet_Count_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Platelet_Count_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Platelet_Count_mean) OVER () END AS Platelet_Count_mean,
  (Sodium_mean - coalesce(avg(Sodium_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Sodium_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Sodium_mean) OVER () END AS Sodium_mean,
  (Potassium_mean - coalesce(avg(Potassium_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Potassium_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Potassium_mean) OVER () END AS Potassium_mean,
  (Chloride_mean - coalesce(avg(Chloride_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Chloride_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Chloride_mean) OVER () END AS Chloride_mean,
  (Calcium_mean - coalesce(avg(Calcium_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Calcium_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Calcium_mean) OVER () END AS Calcium_mean,
  (Magnesium_mean - coalesce(avg(Magnesium_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Magnesium_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Magnesium_mean) OVER () END AS Magnesium_mean,
  (Glucose_mean - coalesce(avg(Glucose_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Glucose_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Glucose_mean) OVER () END AS Glucose_mean,
  (INR_mean - coalesce(avg(INR_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(INR_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(INR_mean) OVER () END AS INR_mean,
  (PT_mean - coalesce(avg(PT_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(PT_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(PT_mean) OVER () END AS PT_mean,
  (aPTT_mean - coalesce(avg(aPTT_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(aPTT_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(aPTT_mean) OVER () END AS aPTT_mean,
  (Creatinine_mean - coalesce(avg(Creatinine_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Creatinine_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Creatinine_mean) OVER () END AS Creatinine_mean,
  (BUN_mean - coalesce(avg(BUN_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(BUN_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(BUN_mean) OVER () END AS BUN_mean,
  (Troponin_mean - coalesce(avg(Troponin_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Troponin_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Troponin_mean) OVER () END AS Troponin_mean,
  (CK_MB_mean - coalesce(avg(CK_MB_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(CK_MB_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(CK_MB_mean) OVER () END AS CK_MB_mean,
  (BNP_mean - coalesce(avg(BNP_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(BNP_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(BNP_mean) OVER () END AS BNP_mean,
  (NT_proBNP_mean - coalesce(avg(NT_proBNP_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(NT_proBNP_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(NT_proBNP_mean) OVER () END AS NT_proBNP_mean,
  (Lactate_mean - coalesce(avg(Lactate_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(Lactate_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(Lactate_mean) OVER () END AS Lactate_mean,
  (CRP_mean - coalesce(avg(CRP_mean) OVER (), 0)) / CASE WHEN coalesce(stddev_pop(CRP_mean) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(CRP_mean) OVER () END AS CRP_mean
FROM ({{lab_signal_summary}})
