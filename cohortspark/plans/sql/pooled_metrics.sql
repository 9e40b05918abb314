-- All heads of both models pooled with each head's best grid threshold.
WITH s AS ({{scored_rows}}),
b AS ({{best_thresholds}}),
p AS (SELECT s.y, s.prob, CASE WHEN s.prob >= b.threshold THEN 1 ELSE 0 END AS pred
      FROM s JOIN b ON s.model = b.model AND s.head = b.head),
c AS (SELECT sum(CASE WHEN y = 0 AND pred = 0 THEN 1 ELSE 0 END) AS tn, sum(CASE WHEN y = 0 AND pred = 1 THEN 1 ELSE 0 END) AS fp,
  sum(CASE WHEN y = 1 AND pred = 0 THEN 1 ELSE 0 END) AS fn, sum(CASE WHEN y = 1 AND pred = 1 THEN 1 ELSE 0 END) AS tp,
  avg((prob - y) * (prob - y)) AS brier, sum(y) AS np, count(*) - sum(y) AS nn FROM p),
hp AS (SELECT prob, sum(y) AS pos, count(*) - sum(y) AS neg FROM p GROUP BY prob),
auc2 AS (SELECT sum(x) AS num FROM (SELECT pos * (coalesce(sum(neg) OVER (ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 0.5 * neg) AS x FROM hp)),
ap AS (SELECT sum(pos * tp / (tp + fp)) AS num FROM (
  SELECT pos, sum(pos) OVER (ORDER BY prob DESC) AS tp, sum(neg) OVER (ORDER BY prob DESC) AS fp FROM hp))
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision_1,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall_1,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_1,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN np > 0 AND nn > 0 THEN auc2.num / (np * nn) END AS auc,
  CASE WHEN np > 0 AND nn > 0 THEN ap.num / np END AS average_precision, brier
FROM c, auc2, ap
