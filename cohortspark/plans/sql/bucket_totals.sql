-- Classified rows and distinct admissions per bucket, all 19 listed.
WITH rules AS ({{diagnosis_rules}}),
classified AS ({{diagnosis_buckets}}),
b AS (SELECT DISTINCT bucket FROM rules)
SELECT b.bucket, CAST(count(c.bucket) AS BIGINT) AS n_rows, CAST(count(DISTINCT c.hadm_id) AS BIGINT) AS n_admissions
FROM b LEFT JOIN classified c ON c.bucket = b.bucket
GROUP BY b.bucket
