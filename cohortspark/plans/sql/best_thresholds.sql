-- Per model and head, the grid threshold with the best F1, the lowest winning ties.
SELECT model, head, threshold, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model, head ORDER BY f1 DESC, threshold ASC) AS r FROM ({{grid_f1}}))
WHERE r = 1
