-- The spine with per-admission counts of classified diagnoses in each bucket.
WITH spine AS ({{episode_spine}}),
classified AS ({{diagnosis_buckets}}),
c AS (
  SELECT subject_id, hadm_id,
    count(*) FILTER (WHERE bucket = 'Acute_MI') AS Acute_MI,
    count(*) FILTER (WHERE bucket = 'Ischemic_HD') AS Ischemic_HD,
    count(*) FILTER (WHERE bucket = 'Heart_Failure') AS Heart_Failure,
    count(*) FILTER (WHERE bucket = 'Arrhythmia') AS Arrhythmia,
    count(*) FILTER (WHERE bucket = 'Hypertension') AS Hypertension,
    count(*) FILTER (WHERE bucket = 'Cerebrovascular') AS Cerebrovascular,
    count(*) FILTER (WHERE bucket = 'Peripheral_Vascular') AS Peripheral_Vascular,
    count(*) FILTER (WHERE bucket = 'Pulmonary_Heart') AS Pulmonary_Heart,
    count(*) FILTER (WHERE bucket = 'Valvular_HD') AS Valvular_HD,
    count(*) FILTER (WHERE bucket = 'Cardiomyopathy') AS Cardiomyopathy,
    count(*) FILTER (WHERE bucket = 'Endocarditis') AS Endocarditis,
    count(*) FILTER (WHERE bucket = 'Pericardial') AS Pericardial,
    count(*) FILTER (WHERE bucket = 'Congenital_HD') AS Congenital_HD,
    count(*) FILTER (WHERE bucket = 'Other_CVD') AS Other_CVD,
    count(*) FILTER (WHERE bucket = 'Aortic_Disease') AS Aortic_Disease,
    count(*) FILTER (WHERE bucket = 'Venous_Thrombo') AS Venous_Thrombo,
    count(*) FILTER (WHERE bucket = 'Arterial_Embolism') AS Arterial_Embolism,
    count(*) FILTER (WHERE bucket = 'Pulmonary_Embolism') AS Pulmonary_Embolism,
    count(*) FILTER (WHERE bucket = 'Other_Vascular') AS Other_Vascular
  FROM classified WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL GROUP BY subject_id, hadm_id)
SELECT s.*,
  CAST(coalesce(c.Acute_MI, 0) AS BIGINT) AS Acute_MI,
  CAST(coalesce(c.Ischemic_HD, 0) AS BIGINT) AS Ischemic_HD,
  CAST(coalesce(c.Heart_Failure, 0) AS BIGINT) AS Heart_Failure,
  CAST(coalesce(c.Arrhythmia, 0) AS BIGINT) AS Arrhythmia,
  CAST(coalesce(c.Hypertension, 0) AS BIGINT) AS Hypertension,
  CAST(coalesce(c.Cerebrovascular, 0) AS BIGINT) AS Cerebrovascular,
  CAST(coalesce(c.Peripheral_Vascular, 0) AS BIGINT) AS Peripheral_Vascular,
  CAST(coalesce(c.Pulmonary_Heart, 0) AS BIGINT) AS Pulmonary_Heart,
  CAST(coalesce(c.Valvular_HD, 0) AS BIGINT) AS Valvular_HD,
  CAST(coalesce(c.Cardiomyopathy, 0) AS BIGINT) AS Cardiomyopathy,
  CAST(coalesce(c.Endocarditis, 0) AS BIGINT) AS Endocarditis,
  CAST(coalesce(c.Pericardial, 0) AS BIGINT) AS Pericardial,
  CAST(coalesce(c.Congenital_HD, 0) AS BIGINT) AS Congenital_HD,
  CAST(coalesce(c.Other_CVD, 0) AS BIGINT) AS Other_CVD,
  CAST(coalesce(c.Aortic_Disease, 0) AS BIGINT) AS Aortic_Disease,
  CAST(coalesce(c.Venous_Thrombo, 0) AS BIGINT) AS Venous_Thrombo,
  CAST(coalesce(c.Arterial_Embolism, 0) AS BIGINT) AS Arterial_Embolism,
  CAST(coalesce(c.Pulmonary_Embolism, 0) AS BIGINT) AS Pulmonary_Embolism,
  CAST(coalesce(c.Other_Vascular, 0) AS BIGINT) AS Other_Vascular
FROM spine s LEFT JOIN c ON s.subject_id = c.subject_id AND s.hadm_id = c.hadm_id
