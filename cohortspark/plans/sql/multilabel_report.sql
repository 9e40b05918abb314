-- Per model, per-head precision, recall, F1 and support at 0.5 and the micro, macro, weighted and samples averages.
WITH s AS ({{scored_rows}}),
c AS ({{confusion_counts}}),
h AS (SELECT model, head AS name,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  tp + fn AS support, tp, fp, fn FROM c),
t AS (SELECT model, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(support) AS support,
  avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
  sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf FROM h GROUP BY model),
r AS (SELECT model, hadm_id,
    sum(CASE WHEN y = 1 AND prob >= 0.5 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN y = 0 AND prob >= 0.5 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN y = 1 AND prob < 0.5 THEN 1 ELSE 0 END) AS fn
  FROM s GROUP BY model, hadm_id),
sa AS (SELECT model,
  avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END) AS precision,
  avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END) AS recall,
  avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS f1 FROM r GROUP BY model)
SELECT model, name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM h
UNION ALL SELECT model, 'micro avg', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END, CAST(support AS BIGINT) FROM t
UNION ALL SELECT model, 'macro avg', mp, mr, mf, CAST(support AS BIGINT) FROM t
UNION ALL SELECT model, 'weighted avg', CASE WHEN support > 0 THEN wp / support ELSE 0.0 END,
  CASE WHEN support > 0 THEN wr / support ELSE 0.0 END, CASE WHEN support > 0 THEN wf / support ELSE 0.0 END,
  CAST(support AS BIGINT) FROM t
UNION ALL SELECT sa.model, 'samples avg', sa.precision, sa.recall, sa.f1, CAST(t.support AS BIGINT)
  FROM sa JOIN t ON sa.model = t.model
