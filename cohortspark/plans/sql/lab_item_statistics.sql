-- Per admission and item of the 16 item-statistics labs: last, min, max, mean, sample std, count.
WITH v AS ({{lab_values}})
SELECT subject_id, hadm_id, itemid, any_value(label) AS label,
  arg_max(valuenum, [epoch_us(charttime), labevent_id]) AS last,
  min(valuenum) AS min, max(valuenum) AS max, avg(valuenum) AS mean, stddev_samp(valuenum) AS std,
  CAST(count(*) AS BIGINT) AS n_values
FROM v WHERE label IN ('Hemoglobin', 'Hematocrit', 'WBC', 'Platelet Count', 'Sodium', 'Potassium', 'Chloride', 'Magnesium', 'Glucose', 'INR', 'PT', 'Creatinine', 'Troponin', 'BNP', 'NT-proBNP', 'Lactate')
GROUP BY subject_id, hadm_id, itemid
