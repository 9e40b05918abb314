-- Each lab's last value up to the first order of a drug class and its first value after it.
WITH spine AS (
  SELECT subject_id, hadm_id, starttime, lower(drug) AS d FROM prescription_rows
  WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND starttime IS NOT NULL),
words(drug_class, word) AS (VALUES
  ('ACE_Inhibitors', 'lisinopril'), ('ACE_Inhibitors', 'enalapril'), ('ACE_Inhibitors', 'captopril'), ('ACE_Inhibitors', 'ramipril'),
  ('Beta_Blockers', 'metoprolol'), ('Beta_Blockers', 'atenolol'), ('Beta_Blockers', 'propranolol'), ('Beta_Blockers', 'carvedilol'),
  ('Statins', 'atorvastatin'), ('Statins', 'simvastatin'), ('Statins', 'rosuvastatin'), ('Statins', 'pravastatin'),
  ('Anticoagulants', 'warfarin'), ('Anticoagulants', 'heparin'), ('Anticoagulants', 'apixaban'), ('Anticoagulants', 'rivaroxaban'),
  ('Anticoagulants', 'dabigatran'),
  ('Diuretics', 'furosemide'), ('Diuretics', 'hydrochlorothiazide'), ('Diuretics', 'spironolactone'),
  ('Calcium_Channel_Blockers', 'amlodipine'), ('Calcium_Channel_Blockers', 'diltiazem'), ('Calcium_Channel_Blockers', 'verapamil')),
orders AS (
  SELECT subject_id, hadm_id, drug_class, min(starttime) AS order_time FROM spine JOIN words ON contains(d, word) GROUP BY ALL),
near AS (
  SELECT o.*, v.label, v.charttime, v.valuenum, v.charttime <= o.order_time AS early,
    row_number() OVER (PARTITION BY o.subject_id, o.hadm_id, drug_class, label, v.charttime <= o.order_time ORDER BY v.charttime DESC, v.labevent_id DESC) AS last,
    row_number() OVER (PARTITION BY o.subject_id, o.hadm_id, drug_class, label, v.charttime <= o.order_time ORDER BY v.charttime, v.labevent_id) AS first
  FROM orders o JOIN ({{lab_values}}) v ON v.subject_id = o.subject_id AND v.hadm_id = o.hadm_id)
SELECT b.subject_id, b.hadm_id, b.drug_class, b.label, b.order_time, b.charttime AS before_time, b.valuenum AS before_value,
  a.charttime AS after_time, a.valuenum AS after_value, a.valuenum - b.valuenum AS change
FROM near b JOIN near a ON a.subject_id = b.subject_id AND a.hadm_id = b.hadm_id AND a.drug_class = b.drug_class AND a.label = b.label
WHERE b.early AND b.last = 1 AND NOT a.early AND a.first = 1
