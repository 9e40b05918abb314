-- Per model, counts over the 8 x 8 grid of dominant true head against best-scored head.
WITH d AS ({{dominant_heads}}),
o AS ({{head_order}}),
m AS (SELECT DISTINCT model FROM head_scores)
SELECT m.model, t.head AS true_head, p.head AS pred_head,
  CAST((SELECT count(*) FROM d WHERE d.model = m.model AND d.true_idx = t.idx AND d.pred_idx = p.idx) AS BIGINT) AS n
FROM m CROSS JOIN o t CROSS JOIN o p
