-- Spells of abnormal vital signs: readings less than 12 hours after the one before belong together.
WITH bounds(label, low, high) AS (VALUES
  ('Heart Rate', 50, 120), ('Respiratory Rate', 12, 25), ('SpO2', 90, NULL), ('Temperature Celsius', 36, 38),
  ('Non Invasive Blood Pressure systolic', 90, 180), ('Non Invasive Blood Pressure diastolic', 50, 110),
  ('Non Invasive Blood Pressure mean', 60, 120)),
r AS (
  SELECT v.subject_id, v.hadm_id, v.charttime, v.label,
    lag(v.charttime) OVER (PARTITION BY v.subject_id, v.hadm_id ORDER BY v.charttime) AS before
  FROM ({{vital_values}}) v JOIN bounds b ON b.label = v.label WHERE v.valuenum < b.low OR v.valuenum > b.high),
s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR charttime >= before + INTERVAL 12 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY subject_id, hadm_id ORDER BY charttime) AS spell FROM r)
SELECT subject_id, hadm_id, min(charttime) AS spell_start, max(charttime) AS spell_end, count(*) AS n_readings,
  CAST(count(DISTINCT label) AS INTEGER) AS n_signals
FROM s GROUP BY subject_id, hadm_id, spell
