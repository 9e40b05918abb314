-- Sorted 0-based codes of the admission categories in the triage and diagnostic conventions.
WITH s AS ({{episode_spine}})
SELECT s.hadm_id,
  CAST(CASE WHEN s.admission_type IS NULL THEN -1 ELSE (SELECT count(DISTINCT x.admission_type) FROM s x WHERE x.admission_type < s.admission_type) END AS INTEGER) AS admission_type_triage,
  CAST(CASE WHEN s.admission_type IS NULL THEN (SELECT count(DISTINCT x.admission_type) FROM s x) ELSE (SELECT count(DISTINCT x.admission_type) FROM s x WHERE x.admission_type < s.admission_type) END AS INTEGER) AS admission_type_diag,
  CAST(CASE WHEN s.insurance IS NULL THEN -1 ELSE (SELECT count(DISTINCT x.insurance) FROM s x WHERE x.insurance < s.insurance) END AS INTEGER) AS insurance_triage,
  CAST(CASE WHEN s.insurance IS NULL THEN (SELECT count(DISTINCT x.insurance) FROM s x) ELSE (SELECT count(DISTINCT x.insurance) FROM s x WHERE x.insurance < s.insurance) END AS INTEGER) AS insurance_diag,
  CAST(CASE WHEN s.marital_status IS NULL THEN -1 ELSE (SELECT count(DISTINCT x.marital_status) FROM s x WHERE x.marital_status < s.marital_status) END AS INTEGER) AS marital_status_triage,
  CAST(CASE WHEN s.marital_status IS NULL THEN (SELECT count(DISTINCT x.marital_status) FROM s x) ELSE (SELECT count(DISTINCT x.marital_status) FROM s x WHERE x.marital_status < s.marital_status) END AS INTEGER) AS marital_status_diag,
  CAST(CASE WHEN s.race IS NULL THEN -1 ELSE (SELECT count(DISTINCT x.race) FROM s x WHERE x.race < s.race) END AS INTEGER) AS race_triage,
  CAST(CASE WHEN s.race IS NULL THEN (SELECT count(DISTINCT x.race) FROM s x) ELSE (SELECT count(DISTINCT x.race) FROM s x WHERE x.race < s.race) END AS INTEGER) AS race_diag,
  CAST(CASE WHEN s.gender IS NULL THEN -1 ELSE (SELECT count(DISTINCT x.gender) FROM s x WHERE x.gender < s.gender) END AS INTEGER) AS gender_triage,
  CAST(CASE WHEN s.gender IS NULL THEN (SELECT count(DISTINCT x.gender) FROM s x) ELSE (SELECT count(DISTINCT x.gender) FROM s x WHERE x.gender < s.gender) END AS INTEGER) AS gender_diag
FROM s
