-- Thresholds chosen on folds 1-4 applied to fold 0 rows.
WITH s AS ({{scored_rows}}),
g(threshold) AS (VALUES (0.10::DOUBLE), (0.15::DOUBLE), (0.20::DOUBLE), (0.25::DOUBLE), (0.30::DOUBLE), (0.35::DOUBLE),
                        (0.40::DOUBLE), (0.45::DOUBLE), (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE)),
c AS (
  SELECT model, head, threshold,
    sum(CASE WHEN y = 1 AND prob >= threshold THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN y = 0 AND prob >= threshold THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN y = 1 AND prob < threshold THEN 1 ELSE 0 END) AS fn
  FROM s CROSS JOIN g WHERE fold BETWEEN 1 AND 4 GROUP BY model, head, threshold),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c),
b AS (SELECT model, head, threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY model, head ORDER BY f1 DESC, threshold) AS r FROM f) WHERE r = 1)
SELECT s.score_id, s.model, s.hadm_id, s.head, s.y, s.prob, b.threshold,
  CAST(CASE WHEN s.prob >= b.threshold THEN 1 ELSE 0 END AS INTEGER) AS pred
FROM s JOIN b ON s.model = b.model AND s.head = b.head WHERE s.fold = 0
