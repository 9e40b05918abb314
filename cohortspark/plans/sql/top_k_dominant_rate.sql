-- Per model, share of complete admissions whose dominant true head ranks within the top 1 and top 5.
WITH d AS ({{dominant_heads}}),
r AS (
  SELECT s.model, s.hadm_id, o.idx,
    row_number() OVER (PARTITION BY s.model, s.hadm_id ORDER BY s.prob DESC, o.idx DESC) AS rank
  FROM ({{scored_rows}}) s JOIN ({{head_order}}) o ON s.head = o.head
  JOIN d ON d.model = s.model AND d.hadm_id = s.hadm_id),
x AS (SELECT r.model, r.rank FROM r JOIN d ON d.model = r.model AND d.hadm_id = r.hadm_id AND d.true_idx = r.idx)
SELECT model, 1 AS k, avg(CASE WHEN rank <= 1 THEN 1.0 ELSE 0.0 END) AS rate, CAST(count(*) AS BIGINT) AS n_admissions
FROM x GROUP BY model
UNION ALL SELECT model, 5, avg(CASE WHEN rank <= 5 THEN 1.0 ELSE 0.0 END), CAST(count(*) AS BIGINT) FROM x GROUP BY model
