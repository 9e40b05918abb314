-- Per admission and item, features of the time-ordered non-null series of the trajectory signals.
WITH labs AS (
  SELECT subject_id, hadm_id, itemid, label, 'lab' AS domain, valuenum AS v,
         row_number() OVER (PARTITION BY subject_id, hadm_id, itemid ORDER BY charttime, labevent_id) - 1 AS i
  FROM ({{lab_values}})
  WHERE label IN ('Hemoglobin', 'Hematocrit', 'WBC', 'Platelet Count', 'Sodium', 'Potassium', 'Chloride',
                  'Magnesium', 'Glucose', 'INR', 'PT', 'Creatinine', 'Troponin', 'BNP', 'NT-proBNP', 'Lactate', 'BUN')),
vitals AS (
  SELECT subject_id, hadm_id, itemid, label, 'vital' AS domain, valuenum AS v,
         row_number() OVER (PARTITION BY subject_id, hadm_id, itemid ORDER BY charttime, valuenum) - 1 AS i
  FROM ({{vital_values}})
  WHERE label IN ('Heart Rate', 'Respiratory Rate', 'SpO2', 'Temperature Celsius', 'Non Invasive Blood Pressure systolic')),
s AS (SELECT *, count(*) OVER (PARTITION BY subject_id, hadm_id, itemid) AS n FROM (SELECT * FROM labs UNION ALL SELECT * FROM vitals)),
f AS (
  SELECT subject_id, hadm_id, itemid, any_value(label) AS label, any_value(domain) AS domain, any_value(n) AS n,
    min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
    max(v) FILTER (WHERE i = n - 1) - max(v) FILTER (WHERE i = 0) AS netchange,
    CASE WHEN count(*) >= 2 THEN regr_slope(v, i) END AS slope,
    CASE WHEN count(*) >= 4 THEN avg(v) FILTER (WHERE i >= floor(0.75 * n)) - avg(v) FILTER (WHERE i < floor(0.25 * n)) END AS lagged_delta,
    avg(CASE WHEN v < 90 THEN 1.0 ELSE 0.0 END) AS below90, avg(CASE WHEN v > 38.5 THEN 1.0 ELSE 0.0 END) AS above385,
    avg(CASE WHEN v > 120 THEN 1.0 ELSE 0.0 END) AS above120, avg(CASE WHEN v > 180 THEN 1.0 ELSE 0.0 END) AS above180,
    avg(CASE WHEN v < 70 THEN 1.0 ELSE 0.0 END) AS below70
  FROM s GROUP BY subject_id, hadm_id, itemid)
SELECT subject_id, hadm_id, itemid, label, domain, min, max, mean, std, iqr, netchange, slope,
  CAST(CASE WHEN slope IS NULL OR round(slope, 12) = 0 THEN 0 WHEN slope > 0 THEN 1 ELSE -1 END AS INTEGER) AS trend,
  lagged_delta,
  CASE WHEN contains(label, 'SpO2') OR contains(label, 'Blood Pressure systolic') THEN below90 END AS time_below_90,
  CASE WHEN contains(label, 'Temperature') THEN above385 END AS time_above_38_5,
  CASE WHEN contains(label, 'Heart Rate') THEN above120 END AS time_above_120,
  CASE WHEN contains(label, 'Glucose') THEN above180 END AS time_above_180,
  CASE WHEN contains(label, 'Glucose') THEN below70 END AS time_below_70
FROM f
