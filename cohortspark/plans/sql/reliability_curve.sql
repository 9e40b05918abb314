-- Ten left-closed bins with edges k/10: rows, mean probability and observed rate.
WITH b AS (SELECT *, (CASE WHEN prob >= 0.1 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.2 THEN 1 ELSE 0 END
  + CASE WHEN prob >= 0.3 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.4 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END
  + CASE WHEN prob >= 0.6 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.7 THEN 1 ELSE 0 END + CASE WHEN prob >= 0.8 THEN 1 ELSE 0 END
  + CASE WHEN prob >= 0.9 THEN 1 ELSE 0 END) AS bin FROM ({{scored_rows}}))
SELECT model, head, CAST(bin AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n, avg(prob) AS mean_prob, avg(y) AS observed_rate
FROM b GROUP BY model, head, bin
