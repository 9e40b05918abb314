-- The 19 bucket rules as (version, three-character prefix, bucket); ICD-9 ranges expanded.
WITH r9(bucket, lo, hi) AS (VALUES
  ('Acute_MI', 410, 414), ('Ischemic_HD', 414, 414), ('Heart_Failure', 428, 428), ('Arrhythmia', 426, 427),
  ('Hypertension', 401, 405), ('Cerebrovascular', 430, 438), ('Peripheral_Vascular', 443, 443),
  ('Pulmonary_Heart', 415, 417), ('Valvular_HD', 394, 397), ('Cardiomyopathy', 425, 425), ('Endocarditis', 421, 421),
  ('Pericardial', 420, 420), ('Pericardial', 423, 423), ('Congenital_HD', 745, 746), ('Other_CVD', 390, 398),
  ('Aortic_Disease', 441, 441), ('Venous_Thrombo', 453, 453), ('Arterial_Embolism', 444, 444),
  ('Pulmonary_Embolism', 415, 415), ('Other_Vascular', 447, 448)),
r10(bucket, prefix) AS (VALUES
  ('Acute_MI', 'I21'), ('Acute_MI', 'I22'), ('Ischemic_HD', 'I20'), ('Ischemic_HD', 'I23'), ('Ischemic_HD', 'I24'),
  ('Ischemic_HD', 'I25'), ('Heart_Failure', 'I50'), ('Arrhythmia', 'I47'), ('Arrhythmia', 'I48'), ('Arrhythmia', 'I49'),
  ('Hypertension', 'I10'), ('Hypertension', 'I11'), ('Hypertension', 'I12'), ('Hypertension', 'I13'),
  ('Hypertension', 'I15'), ('Cerebrovascular', 'I60'), ('Cerebrovascular', 'I61'), ('Cerebrovascular', 'I62'),
  ('Cerebrovascular', 'I63'), ('Cerebrovascular', 'I64'), ('Cerebrovascular', 'I65'), ('Cerebrovascular', 'I66'),
  ('Cerebrovascular', 'I67'), ('Cerebrovascular', 'I68'), ('Cerebrovascular', 'I69'), ('Peripheral_Vascular', 'I70'),
  ('Peripheral_Vascular', 'I71'), ('Peripheral_Vascular', 'I72'), ('Peripheral_Vascular', 'I73'),
  ('Peripheral_Vascular', 'I74'), ('Peripheral_Vascular', 'I77'), ('Pulmonary_Heart', 'I26'), ('Pulmonary_Heart', 'I27'),
  ('Valvular_HD', 'I34'), ('Valvular_HD', 'I35'), ('Valvular_HD', 'I36'), ('Valvular_HD', 'I37'), ('Valvular_HD', 'I38'),
  ('Valvular_HD', 'I39'), ('Cardiomyopathy', 'I42'), ('Cardiomyopathy', 'I43'), ('Endocarditis', 'I33'),
  ('Endocarditis', 'I38'), ('Endocarditis', 'I39'), ('Pericardial', 'I30'), ('Pericardial', 'I31'), ('Pericardial', 'I32'),
  ('Congenital_HD', 'Q20'), ('Congenital_HD', 'Q21'), ('Congenital_HD', 'Q22'), ('Congenital_HD', 'Q23'),
  ('Congenital_HD', 'Q24'), ('Congenital_HD', 'Q25'), ('Congenital_HD', 'Q26'), ('Other_CVD', 'I51'), ('Other_CVD', 'I52'),
  ('Aortic_Disease', 'I71'), ('Venous_Thrombo', 'I80'), ('Venous_Thrombo', 'I81'), ('Venous_Thrombo', 'I82'),
  ('Arterial_Embolism', 'I74'), ('Pulmonary_Embolism', 'I26'), ('Other_Vascular', 'I77'), ('Other_Vascular', 'I78'),
  ('Other_Vascular', 'I79'))
SELECT '9' AS version, lpad(CAST(g.code AS VARCHAR), 3, '0') AS prefix, bucket
FROM r9, LATERAL (SELECT unnest(range(lo, hi + 1)) AS code) g
UNION ALL
SELECT '10', prefix, bucket FROM r10
