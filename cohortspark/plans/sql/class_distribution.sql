-- Positive admissions per bucket, per admission type (null its own group) and overall.
WITH c AS ({{episode_bucket_counts}}),
p AS (SELECT admission_type, 'Acute_MI' AS bucket, sum(CASE WHEN coalesce(Acute_MI, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Acute_MI', sum(CASE WHEN coalesce(Acute_MI, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Ischemic_HD' AS bucket, sum(CASE WHEN coalesce(Ischemic_HD, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Ischemic_HD', sum(CASE WHEN coalesce(Ischemic_HD, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Heart_Failure' AS bucket, sum(CASE WHEN coalesce(Heart_Failure, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Heart_Failure', sum(CASE WHEN coalesce(Heart_Failure, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Arrhythmia' AS bucket, sum(CASE WHEN coalesce(Arrhythmia, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Arrhythmia', sum(CASE WHEN coalesce(Arrhythmia, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Hypertension' AS bucket, sum(CASE WHEN coalesce(Hypertension, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Hypertension', sum(CASE WHEN coalesce(Hypertension, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Cerebrovascular' AS bucket, sum(CASE WHEN coalesce(Cerebrovascular, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Cerebrovascular', sum(CASE WHEN coalesce(Cerebrovascular, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Peripheral_Vascular' AS bucket, sum(CASE WHEN coalesce(Peripheral_Vascular, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Peripheral_Vascular', sum(CASE WHEN coalesce(Peripheral_Vascular, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Pulmonary_Heart' AS bucket, sum(CASE WHEN coalesce(Pulmonary_Heart, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Pulmonary_Heart', sum(CASE WHEN coalesce(Pulmonary_Heart, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Valvular_HD' AS bucket, sum(CASE WHEN coalesce(Valvular_HD, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Valvular_HD', sum(CASE WHEN coalesce(Valvular_HD, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Cardiomyopathy' AS bucket, sum(CASE WHEN coalesce(Cardiomyopathy, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Cardiomyopathy', sum(CASE WHEN coalesce(Cardiomyopathy, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Endocarditis' AS bucket, sum(CASE WHEN coalesce(Endocarditis, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Endocarditis', sum(CASE WHEN coalesce(Endocarditis, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Pericardial' AS bucket, sum(CASE WHEN coalesce(Pericardial, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Pericardial', sum(CASE WHEN coalesce(Pericardial, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Congenital_HD' AS bucket, sum(CASE WHEN coalesce(Congenital_HD, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Congenital_HD', sum(CASE WHEN coalesce(Congenital_HD, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Other_CVD' AS bucket, sum(CASE WHEN coalesce(Other_CVD, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Other_CVD', sum(CASE WHEN coalesce(Other_CVD, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Aortic_Disease' AS bucket, sum(CASE WHEN coalesce(Aortic_Disease, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Aortic_Disease', sum(CASE WHEN coalesce(Aortic_Disease, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Venous_Thrombo' AS bucket, sum(CASE WHEN coalesce(Venous_Thrombo, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Venous_Thrombo', sum(CASE WHEN coalesce(Venous_Thrombo, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Arterial_Embolism' AS bucket, sum(CASE WHEN coalesce(Arterial_Embolism, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Arterial_Embolism', sum(CASE WHEN coalesce(Arterial_Embolism, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Pulmonary_Embolism' AS bucket, sum(CASE WHEN coalesce(Pulmonary_Embolism, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Pulmonary_Embolism', sum(CASE WHEN coalesce(Pulmonary_Embolism, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c
  UNION ALL SELECT admission_type, 'Other_Vascular' AS bucket, sum(CASE WHEN coalesce(Other_Vascular, 0) > 0 THEN 1 ELSE 0 END) AS positives, count(*) AS n FROM c GROUP BY admission_type
  UNION ALL SELECT 'ALL', 'Other_Vascular', sum(CASE WHEN coalesce(Other_Vascular, 0) > 0 THEN 1 ELSE 0 END), count(*) FROM c)
SELECT admission_type, bucket, CAST(positives AS BIGINT) AS positives, CAST(n AS BIGINT) AS n, positives / n AS rate FROM p
