-- Across each patient's admissions in (admittime, hadm_id) order: previous value, delta,
-- hourly rate, rolling 3-admission sample std and inclusive abnormal burden.
SELECT subject_id, hadm_id, admittime,
  lag(Glucose_mean) OVER w AS Glucose_last,
  Glucose_mean - lag(Glucose_mean) OVER w AS Glucose_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (Glucose_mean - lag(Glucose_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS Glucose_slope,
  CASE WHEN count(Glucose_mean) OVER w3 >= 2 THEN stddev_samp(Glucose_mean) OVER w3 END AS Glucose_vol,
  CAST(CASE WHEN Glucose_mean <= 70.0 OR Glucose_mean >= 180.0 THEN 1 ELSE 0 END AS INTEGER) AS Glucose_abn_flag,
  CASE WHEN count(*) OVER w3 >= 2 THEN avg(CASE WHEN Glucose_mean <= 70.0 OR Glucose_mean >= 180.0 THEN 1 ELSE 0 END) OVER w3 END AS Glucose_abn_burden,
  lag(Creatinine_mean) OVER w AS Creatinine_last,
  Creatinine_mean - lag(Creatinine_mean) OVER w AS Creatinine_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (Creatinine_mean - lag(Creatinine_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS Creatinine_slope,
  CASE WHEN count(Creatinine_mean) OVER w3 >= 2 THEN stddev_samp(Creatinine_mean) OVER w3 END AS Creatinine_vol,
  lag(Lactate_mean) OVER w AS Lactate_last,
  Lactate_mean - lag(Lactate_mean) OVER w AS Lactate_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (Lactate_mean - lag(Lactate_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS Lactate_slope,
  CASE WHEN count(Lactate_mean) OVER w3 >= 2 THEN stddev_samp(Lactate_mean) OVER w3 END AS Lactate_vol,
  lag(Heart_Rate_mean) OVER w AS HeartRate_last,
  Heart_Rate_mean - lag(Heart_Rate_mean) OVER w AS HeartRate_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (Heart_Rate_mean - lag(Heart_Rate_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS HeartRate_slope,
  CASE WHEN count(Heart_Rate_mean) OVER w3 >= 2 THEN stddev_samp(Heart_Rate_mean) OVER w3 END AS HeartRate_vol,
  CAST(CASE WHEN Heart_Rate_mean >= 120.0 THEN 1 ELSE 0 END AS INTEGER) AS HeartRate_abn_flag,
  CASE WHEN count(*) OVER w3 >= 2 THEN avg(CASE WHEN Heart_Rate_mean >= 120.0 THEN 1 ELSE 0 END) OVER w3 END AS HeartRate_abn_burden,
  lag(SpO2_mean) OVER w AS SpO2_last,
  SpO2_mean - lag(SpO2_mean) OVER w AS SpO2_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (SpO2_mean - lag(SpO2_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS SpO2_slope,
  CASE WHEN count(SpO2_mean) OVER w3 >= 2 THEN stddev_samp(SpO2_mean) OVER w3 END AS SpO2_vol,
  CAST(CASE WHEN SpO2_mean <= 90.0 THEN 1 ELSE 0 END AS INTEGER) AS SpO2_abn_flag,
  CASE WHEN count(*) OVER w3 >= 2 THEN avg(CASE WHEN SpO2_mean <= 90.0 THEN 1 ELSE 0 END) OVER w3 END AS SpO2_abn_burden,
  lag(Non_Invasive_Blood_Pressure_systolic_mean) OVER w AS SystolicBP_last,
  Non_Invasive_Blood_Pressure_systolic_mean - lag(Non_Invasive_Blood_Pressure_systolic_mean) OVER w AS SystolicBP_delta,
  CASE WHEN epoch_us(admittime) - epoch_us(lag(admittime) OVER w) <> 0
       THEN (Non_Invasive_Blood_Pressure_systolic_mean - lag(Non_Invasive_Blood_Pressure_systolic_mean) OVER w) / ((epoch_us(admittime) - epoch_us(lag(admittime) OVER w)) / 3.6e9) END AS SystolicBP_slope,
  CASE WHEN count(Non_Invasive_Blood_Pressure_systolic_mean) OVER w3 >= 2 THEN stddev_samp(Non_Invasive_Blood_Pressure_systolic_mean) OVER w3 END AS SystolicBP_vol,
  CAST(CASE WHEN Non_Invasive_Blood_Pressure_systolic_mean <= 90.0 THEN 1 ELSE 0 END AS INTEGER) AS SystolicBP_abn_flag,
  CASE WHEN count(*) OVER w3 >= 2 THEN avg(CASE WHEN Non_Invasive_Blood_Pressure_systolic_mean <= 90.0 THEN 1 ELSE 0 END) OVER w3 END AS SystolicBP_abn_burden
FROM ({{enriched_panel}})
WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id),
       w3 AS (PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
