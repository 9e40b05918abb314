-- One row per admission of the prescription lines: first non-null values by rx_row_id,
-- sorted distinct DRG lists, distinct drug and route counts, and drug-class flags.
SELECT subject_id, hadm_id,
  arg_min(admittime, rx_row_id) FILTER (WHERE admittime IS NOT NULL) AS admittime,
  arg_min(dischtime, rx_row_id) FILTER (WHERE dischtime IS NOT NULL) AS dischtime,
  arg_min(admission_type, rx_row_id) FILTER (WHERE admission_type IS NOT NULL) AS admission_type,
  arg_min(insurance, rx_row_id) FILTER (WHERE insurance IS NOT NULL) AS insurance,
  arg_min(marital_status, rx_row_id) FILTER (WHERE marital_status IS NOT NULL) AS marital_status,
  arg_min(race, rx_row_id) FILTER (WHERE race IS NOT NULL) AS race,
  arg_min(gender, rx_row_id) FILTER (WHERE gender IS NOT NULL) AS gender,
  arg_min(anchor_age, rx_row_id) FILTER (WHERE anchor_age IS NOT NULL) AS anchor_age,
  arg_min(hospital_expire_flag, rx_row_id) FILTER (WHERE hospital_expire_flag IS NOT NULL) AS hospital_expire_flag,
  coalesce(list_sort(list_distinct(list(drg_code) FILTER (WHERE drg_code IS NOT NULL))), []) AS drg_codes,
  coalesce(list_sort(list_distinct(list(drg_severity) FILTER (WHERE drg_severity IS NOT NULL))), []) AS drg_severity_raw,
  coalesce(list_sort(list_distinct(list(drg_mortality) FILTER (WHERE drg_mortality IS NOT NULL))), []) AS drg_mortality_raw,
  CAST(count(DISTINCT drug) AS BIGINT) AS n_drugs,
  CAST(count(DISTINCT route_rx) AS BIGINT) AS n_routes,
  max(CASE WHEN contains(lower(drug), 'lisinopril') OR contains(lower(drug), 'enalapril')
            OR contains(lower(drug), 'captopril') OR contains(lower(drug), 'ramipril') THEN 1 ELSE 0 END) AS ACE_Inhibitors,
  max(CASE WHEN contains(lower(drug), 'metoprolol') OR contains(lower(drug), 'atenolol')
            OR contains(lower(drug), 'propranolol') OR contains(lower(drug), 'carvedilol') THEN 1 ELSE 0 END) AS Beta_Blockers,
  max(CASE WHEN contains(lower(drug), 'atorvastatin') OR contains(lower(drug), 'simvastatin')
            OR contains(lower(drug), 'rosuvastatin') OR contains(lower(drug), 'pravastatin') THEN 1 ELSE 0 END) AS Statins,
  max(CASE WHEN contains(lower(drug), 'warfarin') OR contains(lower(drug), 'heparin') OR contains(lower(drug), 'apixaban')
            OR contains(lower(drug), 'rivaroxaban') OR contains(lower(drug), 'dabigatran') THEN 1 ELSE 0 END) AS Anticoagulants,
  max(CASE WHEN contains(lower(drug), 'furosemide') OR contains(lower(drug), 'hydrochlorothiazide')
            OR contains(lower(drug), 'spironolactone') THEN 1 ELSE 0 END) AS Diuretics,
  max(CASE WHEN contains(lower(drug), 'amlodipine') OR contains(lower(drug), 'diltiazem')
            OR contains(lower(drug), 'verapamil') THEN 1 ELSE 0 END) AS Calcium_Channel_Blockers
FROM prescription_rows
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL
GROUP BY subject_id, hadm_id
