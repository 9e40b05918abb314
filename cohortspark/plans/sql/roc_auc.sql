-- AUC per model and head over all positive-negative pairs (ties count half), and the macro mean.
WITH s AS ({{scored_rows}}),
p AS (SELECT a.model, a.head,
  sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS num
  FROM s a JOIN s b ON a.model = b.model AND a.head = b.head AND a.y = 1 AND b.y = 0 GROUP BY a.model, a.head),
n AS (SELECT model, head, sum(y) AS np, count(*) - sum(y) AS nn FROM s GROUP BY model, head),
h AS (SELECT n.model, n.head, CASE WHEN np > 0 AND nn > 0 THEN coalesce(p.num, 0) / (np * nn) END AS auc
      FROM n LEFT JOIN p ON n.model = p.model AND n.head = p.head)
SELECT model, head, auc FROM h
UNION ALL SELECT model, 'macro', avg(auc) FROM h GROUP BY model
