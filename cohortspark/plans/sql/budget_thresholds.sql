-- Per model and head, the 0.9 quantile of prob as threshold, its F1 and alert rate.
WITH s AS ({{scored_rows}}),
t AS (SELECT model, head, quantile_cont(prob, 0.9) AS threshold FROM s GROUP BY model, head),
c AS (
  SELECT s.model, s.head, any_value(t.threshold) AS threshold,
    sum(CASE WHEN y = 1 AND prob >= t.threshold THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN y = 0 AND prob >= t.threshold THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN y = 1 AND prob < t.threshold THEN 1 ELSE 0 END) AS fn,
    avg(CASE WHEN prob >= t.threshold THEN 1.0 ELSE 0.0 END) AS alert_rate
  FROM s JOIN t ON s.model = t.model AND s.head = t.head GROUP BY s.model, s.head)
SELECT model, head, threshold,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, alert_rate
FROM c
