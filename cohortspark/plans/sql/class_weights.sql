-- Balanced class weights of the export targets over the sum of class counts.
WITH e AS ({{export_targets}}),
s AS (SELECT sum(Hypertension) AS Hypertension,
  sum(IschemicHD) AS IschemicHD,
  sum(PulmonaryHD) AS PulmonaryHD,
  sum(HF_Cardiomyopathy) AS HF_Cardiomyopathy,
  sum(Arrhythmias) AS Arrhythmias,
  sum(Cerebrovascular) AS Cerebrovascular,
  sum(ArterialDiseases) AS ArterialDiseases,
  sum(OtherCirculatory) AS OtherCirculatory FROM e),
l AS (SELECT 0 AS idx, 'Hypertension' AS target, Hypertension AS cnt FROM s
  UNION ALL SELECT 1 AS idx, 'IschemicHD' AS target, IschemicHD AS cnt FROM s
  UNION ALL SELECT 2 AS idx, 'PulmonaryHD' AS target, PulmonaryHD AS cnt FROM s
  UNION ALL SELECT 3 AS idx, 'HF_Cardiomyopathy' AS target, HF_Cardiomyopathy AS cnt FROM s
  UNION ALL SELECT 4 AS idx, 'Arrhythmias' AS target, Arrhythmias AS cnt FROM s
  UNION ALL SELECT 5 AS idx, 'Cerebrovascular' AS target, Cerebrovascular AS cnt FROM s
  UNION ALL SELECT 6 AS idx, 'ArterialDiseases' AS target, ArterialDiseases AS cnt FROM s
  UNION ALL SELECT 7 AS idx, 'OtherCirculatory' AS target, OtherCirculatory AS cnt FROM s)
SELECT CAST(idx AS INTEGER) AS "index", target, CAST(cnt AS BIGINT) AS "count",
  CASE WHEN cnt > 0 THEN (SELECT sum(cnt) FROM l) / (8.0 * cnt) ELSE 0.0 END AS weight
FROM l
