-- Per model and admission, the three best-scored heads (equal probs: higher index first).
WITH r AS (
  SELECT s.model, s.hadm_id, s.head, s.prob, s.y,
    row_number() OVER (PARTITION BY s.model, s.hadm_id ORDER BY s.prob DESC, o.idx DESC) AS rank
  FROM ({{scored_rows}}) s JOIN ({{head_order}}) o ON s.head = o.head)
SELECT model, hadm_id, CAST(rank AS INTEGER) AS rank, head, prob, y FROM r WHERE rank <= 3
