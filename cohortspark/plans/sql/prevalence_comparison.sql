-- Observed and predicted positives at 0.5 per model and head.
SELECT model, head, CAST(count(*) AS BIGINT) AS n, CAST(sum(y) AS BIGINT) AS actual,
  CAST(sum(CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS predicted,
  sum(y) / count(*) AS actual_rate, sum(CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END) / count(*) AS predicted_rate
FROM ({{scored_rows}}) GROUP BY model, head
