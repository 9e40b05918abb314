-- Per model and admission with all eight probabilities: dominant true head index and best-scored head index.
WITH s AS (SELECT h.*, o.idx FROM head_scores h JOIN ({{head_order}}) o ON h.head = o.head),
complete AS (SELECT model, hadm_id FROM s GROUP BY model, hadm_id
         HAVING count(DISTINCT CASE WHEN prob IS NOT NULL THEN head END) = 8),
f AS (SELECT s.* FROM s JOIN complete c ON s.model = c.model AND s.hadm_id = c.hadm_id)
SELECT model, hadm_id,
  (SELECT idx FROM f f2 WHERE f2.model = f.model AND f2.hadm_id = f.hadm_id ORDER BY y DESC, idx ASC LIMIT 1) AS true_idx,
  (SELECT idx FROM f f3 WHERE f3.model = f.model AND f3.hadm_id = f.hadm_id AND prob IS NOT NULL ORDER BY prob DESC, idx ASC LIMIT 1) AS pred_idx
FROM f GROUP BY model, hadm_id
