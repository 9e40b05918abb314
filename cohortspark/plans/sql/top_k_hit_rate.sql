-- Per model, share of admissions with a true label among the top 1 and top 5 heads.
WITH r AS (
  SELECT s.model, s.hadm_id, s.y,
    row_number() OVER (PARTITION BY s.model, s.hadm_id ORDER BY s.prob DESC, o.idx DESC) AS rank
  FROM ({{scored_rows}}) s JOIN ({{head_order}}) o ON s.head = o.head),
a AS (SELECT model, hadm_id,
  max(CASE WHEN rank <= 1 AND y = 1 THEN 1 ELSE 0 END) AS h1, max(CASE WHEN rank <= 5 AND y = 1 THEN 1 ELSE 0 END) AS h5
  FROM r GROUP BY model, hadm_id)
SELECT model, 1 AS k, avg(h1) AS hit_rate, CAST(count(*) AS BIGINT) AS n_admissions FROM a GROUP BY model
UNION ALL SELECT model, 5, avg(h5), CAST(count(*) AS BIGINT) FROM a GROUP BY model
