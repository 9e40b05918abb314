-- Derived horizon-model inputs per admission (checked columns: ratios, Glucose flags, calendar).
WITH p AS ({{enriched_panel}}), m AS (SELECT min(admittime) AS t0 FROM p)
SELECT hadm_id,
  CASE WHEN anchor_age >= 0 AND anchor_age < 45 THEN '<45' WHEN anchor_age >= 45 AND anchor_age < 65 THEN '45-64'
       WHEN anchor_age >= 65 AND anchor_age < 75 THEN '65-74' WHEN anchor_age >= 75 AND anchor_age < 85 THEN '75-84'
       WHEN anchor_age >= 85 AND anchor_age < 120 THEN '85+' END AS Age_Group,
  CASE WHEN Creatinine_mean <> 0 THEN BUN_mean / Creatinine_mean END AS BUN_Creatinine_Ratio,
  CASE WHEN Non_Invasive_Blood_Pressure_systolic_mean <> 0 THEN Heart_Rate_mean / Non_Invasive_Blood_Pressure_systolic_mean END AS Shock_Index,
  CASE WHEN Heart_Rate_mean <> 0 THEN Non_Invasive_Blood_Pressure_mean_mean / Heart_Rate_mean END AS MAP_HR_Coupling,
  CASE WHEN WBC_mean <> 0 THEN Platelet_Count_mean / WBC_mean END AS PLR,
  CASE WHEN Hematocrit_mean <> 0 THEN Hemoglobin_mean / Hematocrit_mean END AS HHCC,
  CAST(Glucose_mean IS NULL AS INTEGER) AS Glucose_missing,
  CAST(coalesce(Glucose_mean <= 70, false) AS INTEGER) AS Glucose_low_flag,
  CAST(coalesce(Glucose_mean >= 140, false) AS INTEGER) AS Glucose_high_flag,
  CAST(hour(admittime) AS INTEGER) AS admit_hour, CAST(isodow(admittime) - 1 AS INTEGER) AS admit_weekday,
  CAST(floor((epoch_us(admittime) - epoch_us(m.t0)) / 86400e6) AS BIGINT) AS days_since_start
FROM p, m
