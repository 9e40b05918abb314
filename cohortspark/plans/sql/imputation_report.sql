-- Per lab summary column: type, exact median and share of admissions missing.
WITH s AS ({{lab_signal_summary}})
SELECT 'Hemoglobin_min' AS "column", 'float' AS dtype, quantile_cont(Hemoglobin_min, 0.5) AS fill_value, avg(CASE WHEN Hemoglobin_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hemoglobin_max' AS "column", 'float' AS dtype, quantile_cont(Hemoglobin_max, 0.5) AS fill_value, avg(CASE WHEN Hemoglobin_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hemoglobin_mean' AS "column", 'float' AS dtype, quantile_cont(Hemoglobin_mean, 0.5) AS fill_value, avg(CASE WHEN Hemoglobin_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hemoglobin_std' AS "column", 'float' AS dtype, quantile_cont(Hemoglobin_std, 0.5) AS fill_value, avg(CASE WHEN Hemoglobin_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hematocrit_min' AS "column", 'float' AS dtype, quantile_cont(Hematocrit_min, 0.5) AS fill_value, avg(CASE WHEN Hematocrit_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hematocrit_max' AS "column", 'float' AS dtype, quantile_cont(Hematocrit_max, 0.5) AS fill_value, avg(CASE WHEN Hematocrit_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hematocrit_mean' AS "column", 'float' AS dtype, quantile_cont(Hematocrit_mean, 0.5) AS fill_value, avg(CASE WHEN Hematocrit_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Hematocrit_std' AS "column", 'float' AS dtype, quantile_cont(Hematocrit_std, 0.5) AS fill_value, avg(CASE WHEN Hematocrit_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'WBC_min' AS "column", 'float' AS dtype, quantile_cont(WBC_min, 0.5) AS fill_value, avg(CASE WHEN WBC_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'WBC_max' AS "column", 'float' AS dtype, quantile_cont(WBC_max, 0.5) AS fill_value, avg(CASE WHEN WBC_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'WBC_mean' AS "column", 'float' AS dtype, quantile_cont(WBC_mean, 0.5) AS fill_value, avg(CASE WHEN WBC_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'WBC_std' AS "column", 'float' AS dtype, quantile_cont(WBC_std, 0.5) AS fill_value, avg(CASE WHEN WBC_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Platelet_Count_min' AS "column", 'float' AS dtype, quantile_cont(Platelet_Count_min, 0.5) AS fill_value, avg(CASE WHEN Platelet_Count_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Platelet_Count_max' AS "column", 'float' AS dtype, quantile_cont(Platelet_Count_max, 0.5) AS fill_value, avg(CASE WHEN Platelet_Count_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Platelet_Count_mean' AS "column", 'float' AS dtype, quantile_cont(Platelet_Count_mean, 0.5) AS fill_value, avg(CASE WHEN Platelet_Count_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Platelet_Count_std' AS "column", 'float' AS dtype, quantile_cont(Platelet_Count_std, 0.5) AS fill_value, avg(CASE WHEN Platelet_Count_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Sodium_min' AS "column", 'float' AS dtype, quantile_cont(Sodium_min, 0.5) AS fill_value, avg(CASE WHEN Sodium_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Sodium_max' AS "column", 'float' AS dtype, quantile_cont(Sodium_max, 0.5) AS fill_value, avg(CASE WHEN Sodium_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Sodium_mean' AS "column", 'float' AS dtype, quantile_cont(Sodium_mean, 0.5) AS fill_value, avg(CASE WHEN Sodium_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Sodium_std' AS "column", 'float' AS dtype, quantile_cont(Sodium_std, 0.5) AS fill_value, avg(CASE WHEN Sodium_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Potassium_min' AS "column", 'float' AS dtype, quantile_cont(Potassium_min, 0.5) AS fill_value, avg(CASE WHEN Potassium_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Potassium_max' AS "column", 'float' AS dtype, quantile_cont(Potassium_max, 0.5) AS fill_value, avg(CASE WHEN Potassium_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Potassium_mean' AS "column", 'float' AS dtype, quantile_cont(Potassium_mean, 0.5) AS fill_value, avg(CASE WHEN Potassium_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Potassium_std' AS "column", 'float' AS dtype, quantile_cont(Potassium_std, 0.5) AS fill_value, avg(CASE WHEN Potassium_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Chloride_min' AS "column", 'float' AS dtype, quantile_cont(Chloride_min, 0.5) AS fill_value, avg(CASE WHEN Chloride_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Chloride_max' AS "column", 'float' AS dtype, quantile_cont(Chloride_max, 0.5) AS fill_value, avg(CASE WHEN Chloride_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Chloride_mean' AS "column", 'float' AS dtype, quantile_cont(Chloride_mean, 0.5) AS fill_value, avg(CASE WHEN Chloride_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Chloride_std' AS "column", 'float' AS dtype, quantile_cont(Chloride_std, 0.5) AS fill_value, avg(CASE WHEN Chloride_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Calcium_min' AS "column", 'float' AS dtype, quantile_cont(Calcium_min, 0.5) AS fill_value, avg(CASE WHEN Calcium_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Calcium_max' AS "column", 'float' AS dtype, quantile_cont(Calcium_max, 0.5) AS fill_value, avg(CASE WHEN Calcium_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Calcium_mean' AS "column", 'float' AS dtype, quantile_cont(Calcium_mean, 0.5) AS fill_value, avg(CASE WHEN Calcium_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Calcium_std' AS "column", 'float' AS dtype, quantile_cont(Calcium_std, 0.5) AS fill_value, avg(CASE WHEN Calcium_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Magnesium_min' AS "column", 'float' AS dtype, quantile_cont(Magnesium_min, 0.5) AS fill_value, avg(CASE WHEN Magnesium_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Magnesium_max' AS "column", 'float' AS dtype, quantile_cont(Magnesium_max, 0.5) AS fill_value, avg(CASE WHEN Magnesium_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Magnesium_mean' AS "column", 'float' AS dtype, quantile_cont(Magnesium_mean, 0.5) AS fill_value, avg(CASE WHEN Magnesium_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Magnesium_std' AS "column", 'float' AS dtype, quantile_cont(Magnesium_std, 0.5) AS fill_value, avg(CASE WHEN Magnesium_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Glucose_min' AS "column", 'float' AS dtype, quantile_cont(Glucose_min, 0.5) AS fill_value, avg(CASE WHEN Glucose_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Glucose_max' AS "column", 'float' AS dtype, quantile_cont(Glucose_max, 0.5) AS fill_value, avg(CASE WHEN Glucose_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Glucose_mean' AS "column", 'float' AS dtype, quantile_cont(Glucose_mean, 0.5) AS fill_value, avg(CASE WHEN Glucose_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Glucose_std' AS "column", 'float' AS dtype, quantile_cont(Glucose_std, 0.5) AS fill_value, avg(CASE WHEN Glucose_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'INR_min' AS "column", 'float' AS dtype, quantile_cont(INR_min, 0.5) AS fill_value, avg(CASE WHEN INR_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'INR_max' AS "column", 'float' AS dtype, quantile_cont(INR_max, 0.5) AS fill_value, avg(CASE WHEN INR_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'INR_mean' AS "column", 'float' AS dtype, quantile_cont(INR_mean, 0.5) AS fill_value, avg(CASE WHEN INR_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'INR_std' AS "column", 'float' AS dtype, quantile_cont(INR_std, 0.5) AS fill_value, avg(CASE WHEN INR_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'PT_min' AS "column", 'float' AS dtype, quantile_cont(PT_min, 0.5) AS fill_value, avg(CASE WHEN PT_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'PT_max' AS "column", 'float' AS dtype, quantile_cont(PT_max, 0.5) AS fill_value, avg(CASE WHEN PT_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'PT_mean' AS "column", 'float' AS dtype, quantile_cont(PT_mean, 0.5) AS fill_value, avg(CASE WHEN PT_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'PT_std' AS "column", 'float' AS dtype, quantile_cont(PT_std, 0.5) AS fill_value, avg(CASE WHEN PT_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'aPTT_min' AS "column", 'float' AS dtype, quantile_cont(aPTT_min, 0.5) AS fill_value, avg(CASE WHEN aPTT_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'aPTT_max' AS "column", 'float' AS dtype, quantile_cont(aPTT_max, 0.5) AS fill_value, avg(CASE WHEN aPTT_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'aPTT_mean' AS "column", 'float' AS dtype, quantile_cont(aPTT_mean, 0.5) AS fill_value, avg(CASE WHEN aPTT_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'aPTT_std' AS "column", 'float' AS dtype, quantile_cont(aPTT_std, 0.5) AS fill_value, avg(CASE WHEN aPTT_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Creatinine_min' AS "column", 'float' AS dtype, quantile_cont(Creatinine_min, 0.5) AS fill_value, avg(CASE WHEN Creatinine_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Creatinine_max' AS "column", 'float' AS dtype, quantile_cont(Creatinine_max, 0.5) AS fill_value, avg(CASE WHEN Creatinine_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Creatinine_mean' AS "column", 'float' AS dtype, quantile_cont(Creatinine_mean, 0.5) AS fill_value, avg(CASE WHEN Creatinine_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Creatinine_std' AS "column", 'float' AS dtype, quantile_cont(Creatinine_std, 0.5) AS fill_value, avg(CASE WHEN Creatinine_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BUN_min' AS "column", 'float' AS dtype, quantile_cont(BUN_min, 0.5) AS fill_value, avg(CASE WHEN BUN_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BUN_max' AS "column", 'float' AS dtype, quantile_cont(BUN_max, 0.5) AS fill_value, avg(CASE WHEN BUN_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BUN_mean' AS "column", 'float' AS dtype, quantile_cont(BUN_mean, 0.5) AS fill_value, avg(CASE WHEN BUN_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BUN_std' AS "column", 'float' AS dtype, quantile_cont(BUN_std, 0.5) AS fill_value, avg(CASE WHEN BUN_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Troponin_min' AS "column", 'float' AS dtype, quantile_cont(Troponin_min, 0.5) AS fill_value, avg(CASE WHEN Troponin_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Troponin_max' AS "column", 'float' AS dtype, quantile_cont(Troponin_max, 0.5) AS fill_value, avg(CASE WHEN Troponin_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Troponin_mean' AS "column", 'float' AS dtype, quantile_cont(Troponin_mean, 0.5) AS fill_value, avg(CASE WHEN Troponin_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Troponin_std' AS "column", 'float' AS dtype, quantile_cont(Troponin_std, 0.5) AS fill_value, avg(CASE WHEN Troponin_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CK_MB_min' AS "column", 'float' AS dtype, quantile_cont(CK_MB_min, 0.5) AS fill_value, avg(CASE WHEN CK_MB_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CK_MB_max' AS "column", 'float' AS dtype, quantile_cont(CK_MB_max, 0.5) AS fill_value, avg(CASE WHEN CK_MB_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CK_MB_mean' AS "column", 'float' AS dtype, quantile_cont(CK_MB_mean, 0.5) AS fill_value, avg(CASE WHEN CK_MB_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CK_MB_std' AS "column", 'float' AS dtype, quantile_cont(CK_MB_std, 0.5) AS fill_value, avg(CASE WHEN CK_MB_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BNP_min' AS "column", 'float' AS dtype, quantile_cont(BNP_min, 0.5) AS fill_value, avg(CASE WHEN BNP_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BNP_max' AS "column", 'float' AS dtype, quantile_cont(BNP_max, 0.5) AS fill_value, avg(CASE WHEN BNP_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BNP_mean' AS "column", 'float' AS dtype, quantile_cont(BNP_mean, 0.5) AS fill_value, avg(CASE WHEN BNP_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'BNP_std' AS "column", 'float' AS dtype, quantile_cont(BNP_std, 0.5) AS fill_value, avg(CASE WHEN BNP_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'NT_proBNP_min' AS "column", 'float' AS dtype, quantile_cont(NT_proBNP_min, 0.5) AS fill_value, avg(CASE WHEN NT_proBNP_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'NT_proBNP_max' AS "column", 'float' AS dtype, quantile_cont(NT_proBNP_max, 0.5) AS fill_value, avg(CASE WHEN NT_proBNP_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'NT_proBNP_mean' AS "column", 'float' AS dtype, quantile_cont(NT_proBNP_mean, 0.5) AS fill_value, avg(CASE WHEN NT_proBNP_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'NT_proBNP_std' AS "column", 'float' AS dtype, quantile_cont(NT_proBNP_std, 0.5) AS fill_value, avg(CASE WHEN NT_proBNP_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Lactate_min' AS "column", 'float' AS dtype, quantile_cont(Lactate_min, 0.5) AS fill_value, avg(CASE WHEN Lactate_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Lactate_max' AS "column", 'float' AS dtype, quantile_cont(Lactate_max, 0.5) AS fill_value, avg(CASE WHEN Lactate_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Lactate_mean' AS "column", 'float' AS dtype, quantile_cont(Lactate_mean, 0.5) AS fill_value, avg(CASE WHEN Lactate_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'Lactate_std' AS "column", 'float' AS dtype, quantile_cont(Lactate_std, 0.5) AS fill_value, avg(CASE WHEN Lactate_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CRP_min' AS "column", 'float' AS dtype, quantile_cont(CRP_min, 0.5) AS fill_value, avg(CASE WHEN CRP_min IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CRP_max' AS "column", 'float' AS dtype, quantile_cont(CRP_max, 0.5) AS fill_value, avg(CASE WHEN CRP_max IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CRP_mean' AS "column", 'float' AS dtype, quantile_cont(CRP_mean, 0.5) AS fill_value, avg(CASE WHEN CRP_mean IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
  UNION ALL SELECT 'CRP_std' AS "column", 'float' AS dtype, quantile_cont(CRP_std, 0.5) AS fill_value, avg(CASE WHEN CRP_std IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct FROM s
