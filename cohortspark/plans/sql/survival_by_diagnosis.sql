-- Kaplan-Meier estimate per bucket, counted afresh for every day on which someone dies.
WITH stays AS (SELECT * FROM ({{episode_bucket_counts}}) WHERE dischtime >= admittime),
entries AS (
  SELECT subject_id, bucket, min(admittime) AS entry
  FROM (UNPIVOT stays ON Acute_MI, Ischemic_HD, Heart_Failure, Arrhythmia, Hypertension, Cerebrovascular, Peripheral_Vascular,
    Pulmonary_Heart, Valvular_HD, Cardiomyopathy, Endocarditis, Pericardial, Congenital_HD, Other_CVD, Aortic_Disease,
    Venous_Thrombo, Arterial_Embolism, Pulmonary_Embolism, Other_Vascular INTO NAME bucket VALUE n)
  WHERE n > 0 GROUP BY subject_id, bucket),
ends AS (
  SELECT *, (SELECT min(dischtime) FROM stays s WHERE s.subject_id = e.subject_id AND hospital_expire_flag = 1 AND dischtime >= entry) AS death,
    (SELECT max(dischtime) FROM stays s WHERE s.subject_id = e.subject_id) AS last
  FROM entries e),
days AS (SELECT bucket, death IS NOT NULL AS died, CAST(floor(epoch_us(coalesce(death, last) - entry) / 86400000000) AS BIGINT) AS day FROM ends),
deaths AS (SELECT bucket, day, count(*) AS deaths FROM days WHERE died GROUP BY bucket, day),
risks AS (SELECT *, (SELECT count(*) FROM days d WHERE d.bucket = x.bucket AND d.day >= x.day) AS at_risk FROM deaths x)
SELECT bucket, day, at_risk, deaths, (SELECT product(1 - r.deaths / r.at_risk) FROM risks r WHERE r.bucket = x.bucket AND r.day <= x.day) AS survival
FROM risks x
