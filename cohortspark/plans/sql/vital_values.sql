-- Charted values of the seven vitals, exact duplicate rows once, labeled.
SELECT e.subject_id, e.hadm_id, e.itemid, e.charttime, e.valuenum, i.label
FROM (SELECT DISTINCT * FROM chart_events) e JOIN chart_items i ON e.itemid = i.itemid
WHERE i.label IN ('Heart Rate', 'Respiratory Rate', 'SpO2', 'Temperature Celsius', 'Non Invasive Blood Pressure systolic', 'Non Invasive Blood Pressure diastolic', 'Non Invasive Blood Pressure mean')
  AND e.valuenum IS NOT NULL AND e.subject_id IS NOT NULL AND e.hadm_id IS NOT NULL
