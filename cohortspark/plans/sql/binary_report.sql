-- Per model and head, class-0 and class-1 precision, recall, F1, accuracy and class averages at 0.5.
WITH c AS ({{confusion_counts}}),
m AS (SELECT *,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS precision_0,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS recall_0,
  CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f1_0,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision_1,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall_1,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_1,
  tp + fp + fn + tn AS n FROM c)
SELECT model, head, precision_0, recall_0, f1_0, precision_1, recall_1, f1_1,
  (tp + tn) / n AS accuracy, (f1_0 + f1_1) / 2 AS macro_f1,
  (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n AS weighted_f1, CAST(n AS BIGINT) AS n
FROM m
