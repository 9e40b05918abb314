-- Eight export-group targets per admission, binary and as the bitwise OR of member counts.
SELECT hadm_id,
  CAST(greatest(coalesce(Hypertension, 0), 0) > 0 AS INTEGER) AS Hypertension,
  CAST(greatest(coalesce(Ischemic_HD, 0), coalesce(Acute_MI, 0), 0) > 0 AS INTEGER) AS IschemicHD,
  CAST(greatest(coalesce(Pulmonary_Heart, 0), coalesce(Pulmonary_Embolism, 0), 0) > 0 AS INTEGER) AS PulmonaryHD,
  CAST(greatest(coalesce(Heart_Failure, 0), coalesce(Cardiomyopathy, 0), 0) > 0 AS INTEGER) AS HF_Cardiomyopathy,
  CAST(greatest(coalesce(Arrhythmia, 0), 0) > 0 AS INTEGER) AS Arrhythmias,
  CAST(greatest(coalesce(Cerebrovascular, 0), 0) > 0 AS INTEGER) AS Cerebrovascular,
  CAST(greatest(coalesce(Aortic_Disease, 0), coalesce(Arterial_Embolism, 0), coalesce(Peripheral_Vascular, 0), 0) > 0 AS INTEGER) AS ArterialDiseases,
  CAST(greatest(coalesce(Valvular_HD, 0), coalesce(Endocarditis, 0), coalesce(Pericardial, 0), coalesce(Congenital_HD, 0), coalesce(Other_CVD, 0), coalesce(Venous_Thrombo, 0), coalesce(Other_Vascular, 0), 0) > 0 AS INTEGER) AS OtherCirculatory,
  CAST(CAST(coalesce(Hypertension, 0) AS BIGINT) AS BIGINT) AS Hypertension_raw,
  CAST(CAST(coalesce(Ischemic_HD, 0) AS BIGINT) | CAST(coalesce(Acute_MI, 0) AS BIGINT) AS BIGINT) AS IschemicHD_raw,
  CAST(CAST(coalesce(Pulmonary_Heart, 0) AS BIGINT) | CAST(coalesce(Pulmonary_Embolism, 0) AS BIGINT) AS BIGINT) AS PulmonaryHD_raw,
  CAST(CAST(coalesce(Heart_Failure, 0) AS BIGINT) | CAST(coalesce(Cardiomyopathy, 0) AS BIGINT) AS BIGINT) AS HF_Cardiomyopathy_raw,
  CAST(CAST(coalesce(Arrhythmia, 0) AS BIGINT) AS BIGINT) AS Arrhythmias_raw,
  CAST(CAST(coalesce(Cerebrovascular, 0) AS BIGINT) AS BIGINT) AS Cerebrovascular_raw,
  CAST(CAST(coalesce(Aortic_Disease, 0) AS BIGINT) | CAST(coalesce(Arterial_Embolism, 0) AS BIGINT) | CAST(coalesce(Peripheral_Vascular, 0) AS BIGINT) AS BIGINT) AS ArterialDiseases_raw,
  CAST(CAST(coalesce(Valvular_HD, 0) AS BIGINT) | CAST(coalesce(Endocarditis, 0) AS BIGINT) | CAST(coalesce(Pericardial, 0) AS BIGINT) | CAST(coalesce(Congenital_HD, 0) AS BIGINT) | CAST(coalesce(Other_CVD, 0) AS BIGINT) | CAST(coalesce(Venous_Thrombo, 0) AS BIGINT) | CAST(coalesce(Other_Vascular, 0) AS BIGINT) AS BIGINT) AS OtherCirculatory_raw
FROM ({{episode_bucket_counts}})
