-- Lab results of the 21 labs with a value and keys, re-deliveries once, labeled.
SELECT DISTINCT e.labevent_id, e.subject_id, e.hadm_id, e.itemid, e.charttime, e.valuenum, i.label
FROM lab_events e JOIN lab_items i ON e.itemid = i.itemid
WHERE i.label IN ('Hemoglobin', 'Hematocrit', 'WBC', 'Platelet Count', 'Sodium', 'Potassium', 'Chloride', 'Calcium', 'Magnesium', 'Glucose', 'INR', 'PT', 'aPTT', 'Creatinine', 'BUN', 'Troponin', 'CK-MB', 'BNP', 'NT-proBNP', 'Lactate', 'CRP')
  AND e.valuenum IS NOT NULL AND e.subject_id IS NOT NULL AND e.hadm_id IS NOT NULL
