-- Offending admissions per check of the spine.
WITH s AS ({{episode_spine}}),
d AS (SELECT hadm_id, count(*) AS c FROM s GROUP BY hadm_id)
SELECT 'null_entity' AS "check", CAST(count(*) FILTER (WHERE subject_id IS NULL) AS BIGINT) AS n_rows FROM s
UNION ALL SELECT 'null_admittime', count(*) FILTER (WHERE admittime IS NULL) FROM s
UNION ALL SELECT 'null_dischtime', count(*) FILTER (WHERE dischtime IS NULL) FROM s
UNION ALL SELECT 'dischtime_before_admittime', count(*) FILTER (WHERE dischtime < admittime) FROM s
UNION ALL SELECT 'duplicate_admission', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) FROM d
