-- Lab and vital summaries of the first 12 hours of each admission of the spine.
WITH spine AS ({{episode_spine}}),
v AS (SELECT subject_id, hadm_id, label, valuenum, charttime FROM ({{lab_values}})
      UNION ALL SELECT subject_id, hadm_id, label, valuenum, charttime FROM ({{vital_values}})),
w AS (SELECT v.* FROM v JOIN spine s ON v.subject_id = s.subject_id AND v.hadm_id = s.hadm_id
      WHERE v.charttime >= s.admittime AND v.charttime < s.admittime + INTERVAL 12 HOUR)
SELECT subject_id, hadm_id, label, CAST(count(*) AS BIGINT) AS n, min(valuenum) AS min, max(valuenum) AS max,
  avg(valuenum) AS mean, stddev_samp(valuenum) AS std,
  CAST(max(CASE WHEN label = 'Hemoglobin' THEN CASE WHEN valuenum < 12.0 THEN 1 ELSE 0 END WHEN label = 'Hematocrit' THEN CASE WHEN valuenum < 36.0 THEN 1 ELSE 0 END WHEN label = 'WBC' THEN CASE WHEN valuenum < 4.0 OR valuenum > 11.0 THEN 1 ELSE 0 END WHEN label = 'Platelet Count' THEN CASE WHEN valuenum < 150.0 OR valuenum > 450.0 THEN 1 ELSE 0 END WHEN label = 'Sodium' THEN CASE WHEN valuenum < 135.0 OR valuenum > 145.0 THEN 1 ELSE 0 END WHEN label = 'Potassium' THEN CASE WHEN valuenum < 3.5 OR valuenum > 5.0 THEN 1 ELSE 0 END WHEN label = 'Chloride' THEN CASE WHEN valuenum < 98.0 OR valuenum > 107.0 THEN 1 ELSE 0 END WHEN label = 'Calcium' THEN CASE WHEN valuenum < 8.5 OR valuenum > 10.5 THEN 1 ELSE 0 END WHEN label = 'Magnesium' THEN CASE WHEN valuenum < 1.7 OR valuenum > 2.2 THEN 1 ELSE 0 END WHEN label = 'Glucose' THEN CASE WHEN valuenum < 70.0 OR valuenum > 140.0 THEN 1 ELSE 0 END WHEN label = 'INR' THEN CASE WHEN valuenum > 1.2 THEN 1 ELSE 0 END WHEN label = 'PT' THEN CASE WHEN valuenum > 15.0 THEN 1 ELSE 0 END WHEN label = 'aPTT' THEN CASE WHEN valuenum > 40.0 THEN 1 ELSE 0 END WHEN label = 'Creatinine' THEN CASE WHEN valuenum > 1.3 THEN 1 ELSE 0 END WHEN label = 'BUN' THEN CASE WHEN valuenum > 20.0 THEN 1 ELSE 0 END WHEN label = 'Troponin' THEN CASE WHEN valuenum > 0.04 THEN 1 ELSE 0 END WHEN label = 'CK-MB' THEN CASE WHEN valuenum > 5.0 THEN 1 ELSE 0 END WHEN label = 'BNP' THEN CASE WHEN valuenum > 100.0 THEN 1 ELSE 0 END WHEN label = 'NT-proBNP' THEN CASE WHEN valuenum > 125.0 THEN 1 ELSE 0 END WHEN label = 'Lactate' THEN CASE WHEN valuenum > 2.0 THEN 1 ELSE 0 END WHEN label = 'CRP' THEN CASE WHEN valuenum > 5.0 THEN 1 ELSE 0 END WHEN label = 'Heart Rate' THEN CASE WHEN valuenum < 50.0 OR valuenum > 120.0 THEN 1 ELSE 0 END WHEN label = 'Respiratory Rate' THEN CASE WHEN valuenum < 12.0 OR valuenum > 25.0 THEN 1 ELSE 0 END WHEN label = 'SpO2' THEN CASE WHEN valuenum < 90.0 THEN 1 ELSE 0 END WHEN label = 'Temperature Celsius' THEN CASE WHEN valuenum < 36.0 OR valuenum > 38.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure systolic' THEN CASE WHEN valuenum < 90.0 OR valuenum > 180.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure diastolic' THEN CASE WHEN valuenum < 50.0 OR valuenum > 110.0 THEN 1 ELSE 0 END WHEN label = 'Non Invasive Blood Pressure mean' THEN CASE WHEN valuenum < 60.0 OR valuenum > 120.0 THEN 1 ELSE 0 END ELSE 0 END) AS INTEGER) AS abnormal
FROM w GROUP BY subject_id, hadm_id, label
