-- Eight model-group targets per admission and the index of the first largest.
WITH c AS ({{episode_bucket_counts}}),
t AS (SELECT hadm_id,
  CAST(coalesce(Acute_MI, 0) + coalesce(Ischemic_HD, 0) > 0 AS INTEGER) AS t0,
  CAST(coalesce(Arrhythmia, 0) > 0 AS INTEGER) AS t1,
  CAST(coalesce(Heart_Failure, 0) + coalesce(Cardiomyopathy, 0) > 0 AS INTEGER) AS t2,
  CAST(coalesce(Cerebrovascular, 0) > 0 AS INTEGER) AS t3,
  CAST(coalesce(Arterial_Embolism, 0) + coalesce(Peripheral_Vascular, 0) + coalesce(Pulmonary_Embolism, 0) + coalesce(Venous_Thrombo, 0) > 0 AS INTEGER) AS t4,
  CAST(coalesce(Valvular_HD, 0) + coalesce(Endocarditis, 0) + coalesce(Pericardial, 0) > 0 AS INTEGER) AS t5,
  CAST(coalesce(Congenital_HD, 0) + coalesce(Aortic_Disease, 0) + coalesce(Pulmonary_Heart, 0) > 0 AS INTEGER) AS t6,
  CAST(coalesce(Other_CVD, 0) + coalesce(Other_Vascular, 0) + coalesce(Hypertension, 0) > 0 AS INTEGER) AS t7
  FROM c)
SELECT *, CAST(list_position([t0, t1, t2, t3, t4, t5, t6, t7], list_max([t0, t1, t2, t3, t4, t5, t6, t7])) - 1 AS INTEGER) AS dominant
FROM t
