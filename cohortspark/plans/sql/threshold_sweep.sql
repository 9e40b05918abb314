-- Macro and micro F1 per model at thresholds 0.3 to 0.7.
WITH s AS ({{scored_rows}}),
g(threshold) AS (VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE)),
c AS (
  SELECT model, head, threshold,
    sum(CASE WHEN y = 1 AND prob >= threshold THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN y = 0 AND prob >= threshold THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN y = 1 AND prob < threshold THEN 1 ELSE 0 END) AS fn
  FROM s CROSS JOIN g GROUP BY model, head, threshold)
SELECT model, threshold,
  avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END) AS macro_f1,
  CASE WHEN sum(2 * tp + fp + fn) > 0 THEN 2.0 * sum(tp) / sum(2 * tp + fp + fn) ELSE 0.0 END AS micro_f1
FROM c GROUP BY model, threshold
