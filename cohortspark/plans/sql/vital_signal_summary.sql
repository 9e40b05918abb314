-- Per admission, min, max, mean, sample std and strict abnormal flag of the seven vitals.
WITH v AS ({{vital_values}}),
long AS (
  SELECT subject_id, hadm_id, label, min(valuenum) AS min_, max(valuenum) AS max_, avg(valuenum) AS mean_,
         stddev_samp(valuenum) AS std_, max(CASE WHEN label = 'Heart Rate' THEN CASE WHEN valuenum < 50.0 OR valuenum > 120.0 THEN 1 ELSE 0 END WHEN label = 'Respiratory Rate' THEN CASE WHEN valuenum < 12.0 OR valuenum > 25.0 THEN 1 ELSE 0 END WHEN label = 'SpO2' THEN CASE WHEN valuenum < 90.0 THEN 1 ELSE 0 END WHEN label = 'Temperature Celsius' THEN CASE WHEN valuenum < 36.0 OR valuenum > 38.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure systolic' THEN CASE WHEN valuenum < 90.0 OR valuenum > 180.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure diastolic' THEN CASE WHEN valuenum < 50.0 OR valuenum > 110.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure mean' THEN CASE WHEN valuenum < 60.0 OR valuenum > 120.0 THEN 1 ELSE 0 END ELSE 0 END) AS ab_
  FROM v GROUP BY subject_id, hadm_id, label)
SELECT subject_id, hadm_id,
  max(min_) FILTER (WHERE label = 'Heart Rate') AS Heart_Rate_min,
  max(max_) FILTER (WHERE label = 'Heart Rate') AS Heart_Rate_max,
  max(mean_) FILTER (WHERE label = 'Heart Rate') AS Heart_Rate_mean,
  max(std_) FILTER (WHERE label = 'Heart Rate') AS Heart_Rate_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Heart Rate'), 0) AS INTEGER) AS Heart_Rate_abnormal,
  max(min_) FILTER (WHERE label = 'Respiratory Rate') AS Respiratory_Rate_min,
  max(max_) FILTER (WHERE label = 'Respiratory Rate') AS Respiratory_Rate_max,
  max(mean_) FILTER (WHERE label = 'Respiratory Rate') AS Respiratory_Rate_mean,
  max(std_) FILTER (WHERE label = 'Respiratory Rate') AS Respiratory_Rate_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Respiratory Rate'), 0) AS INTEGER) AS Respiratory_Rate_abnormal,
  max(min_) FILTER (WHERE label = 'SpO2') AS SpO2_min,
  max(max_) FILTER (WHERE label = 'SpO2') AS SpO2_max,
  max(mean_) FILTER (WHERE label = 'SpO2') AS SpO2_mean,
  max(std_) FILTER (WHERE label = 'SpO2') AS SpO2_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'SpO2'), 0) AS INTEGER) AS SpO2_abnormal,
  max(min_) FILTER (WHERE label = 'Temperature Celsius') AS Temperature_Celsius_min,
  max(max_) FILTER (WHERE label = 'Temperature Celsius') AS Temperature_Celsius_max,
  max(mean_) FILTER (WHERE label = 'Temperature Celsius') AS Temperature_Celsius_mean,
  max(std_) FILTER (WHERE label = 'Temperature Celsius') AS Temperature_Celsius_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Temperature Celsius'), 0) AS INTEGER) AS Temperature_Celsius_abnormal,
  max(min_) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic') AS Non_Invasive_Blood_Pressure_systolic_min,
  max(max_) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic') AS Non_Invasive_Blood_Pressure_systolic_max,
  max(mean_) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic') AS Non_Invasive_Blood_Pressure_systolic_mean,
  max(std_) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic') AS Non_Invasive_Blood_Pressure_systolic_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Non Invasive Blood Pressure systolic'), 0) AS INTEGER) AS Non_Invasive_Blood_Pressure_systolic_abnormal,
  max(min_) FILTER (WHERE label = 'Non Invasive Blood Pressure diastolic') AS Non_Invasive_Blood_Pressure_diastolic_min,
  max(max_) FILTER (WHERE label = 'Non Invasive Blood Pressure diastolic') AS Non_Invasive_Blood_Pressure_diastolic_max,
  max(mean_) FILTER (WHERE label = 'Non Invasive Blood Pressure diastolic') AS Non_Invasive_Blood_Pressure_diastolic_mean,
  max(std_) FILTER (WHERE label = 'Non Invasive Blood Pressure diastolic') AS Non_Invasive_Blood_Pressure_diastolic_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Non Invasive Blood Pressure diastolic'), 0) AS INTEGER) AS Non_Invasive_Blood_Pressure_diastolic_abnormal,
  max(min_) FILTER (WHERE label = 'Non Invasive Blood Pressure mean') AS Non_Invasive_Blood_Pressure_mean_min,
  max(max_) FILTER (WHERE label = 'Non Invasive Blood Pressure mean') AS Non_Invasive_Blood_Pressure_mean_max,
  max(mean_) FILTER (WHERE label = 'Non Invasive Blood Pressure mean') AS Non_Invasive_Blood_Pressure_mean_mean,
  max(std_) FILTER (WHERE label = 'Non Invasive Blood Pressure mean') AS Non_Invasive_Blood_Pressure_mean_std,
  CAST(coalesce(max(ab_) FILTER (WHERE label = 'Non Invasive Blood Pressure mean'), 0) AS INTEGER) AS Non_Invasive_Blood_Pressure_mean_abnormal
FROM long GROUP BY subject_id, hadm_id
