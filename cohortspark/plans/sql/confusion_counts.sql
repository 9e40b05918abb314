-- Two-by-two counts per model and head at 0.5.
SELECT model, head,
  CAST(sum(CASE WHEN y = 0 AND prob < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
  CAST(sum(CASE WHEN y = 0 AND prob >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
  CAST(sum(CASE WHEN y = 1 AND prob < 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
  CAST(sum(CASE WHEN y = 1 AND prob >= 0.5 THEN 1 ELSE 0 END) AS BIGINT) AS tp
FROM ({{scored_rows}}) GROUP BY model, head
