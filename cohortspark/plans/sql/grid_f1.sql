-- Confusion counts and F1 per model, head and threshold of the 0.10-0.60 grid.
WITH s AS ({{scored_rows}}),
g(threshold) AS (VALUES (0.10::DOUBLE), (0.15::DOUBLE), (0.20::DOUBLE), (0.25::DOUBLE), (0.30::DOUBLE), (0.35::DOUBLE),
                        (0.40::DOUBLE), (0.45::DOUBLE), (0.50::DOUBLE), (0.55::DOUBLE), (0.60::DOUBLE)),
c AS (
  SELECT model, head, threshold,
    sum(CASE WHEN y = 1 AND prob >= threshold THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN y = 0 AND prob >= threshold THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN y = 1 AND prob < threshold THEN 1 ELSE 0 END) AS fn
  FROM s CROSS JOIN g GROUP BY model, head, threshold)
SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
