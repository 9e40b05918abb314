-- Five left-closed bins: rows and macro precision, recall, F1 over the classes present at 0.5.
WITH b AS (SELECT *, (CASE WHEN prob >= 0.2 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.4 THEN 1 ELSE 0 END
  + CASE WHEN prob >= 0.6 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.8 THEN 1 ELSE 0 END) AS bin,
  CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END AS pred FROM ({{scored_rows}})),
c AS (SELECT model, head, bin, count(*) AS n,
  sum(CASE WHEN y = 1 AND pred = 1 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN y = 0 AND pred = 1 THEN 1 ELSE 0 END) AS fp,
  sum(CASE WHEN y = 1 AND pred = 0 THEN 1 ELSE 0 END) AS fn, sum(CASE WHEN y = 0 AND pred = 0 THEN 1 ELSE 0 END) AS tn
  FROM b GROUP BY model, head, bin),
k AS (SELECT *, tp + fp + fn > 0 AS has1, tn + fp + fn > 0 AS has0 FROM c)
SELECT model, head, CAST(bin AS INTEGER) AS bin, CAST(n AS BIGINT) AS n,
  ((CASE WHEN has1 THEN CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END ELSE 0.0 END)
   + (CASE WHEN has0 THEN CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END ELSE 0.0 END))
   / (CAST(has1 AS INTEGER) + CAST(has0 AS INTEGER)) AS macro_precision,
  ((CASE WHEN has1 THEN CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END ELSE 0.0 END)
   + (CASE WHEN has0 THEN CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END ELSE 0.0 END))
   / (CAST(has1 AS INTEGER) + CAST(has0 AS INTEGER)) AS macro_recall,
  ((CASE WHEN has1 THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END ELSE 0.0 END)
   + (CASE WHEN has0 THEN CASE WHEN 2 * tn + fp + fn > 0 THEN 2.0 * tn / (2 * tn + fp + fn) ELSE 0.0 END ELSE 0.0 END))
   / (CAST(has1 AS INTEGER) + CAST(has0 AS INTEGER)) AS macro_f1
FROM k
