-- Brier score per model and head and the mean over heads.
WITH h AS (SELECT model, head, avg((prob - y) * (prob - y)) AS brier FROM ({{scored_rows}}) GROUP BY model, head)
SELECT model, head, brier FROM h UNION ALL SELECT model, 'mean', avg(brier) FROM h GROUP BY model
