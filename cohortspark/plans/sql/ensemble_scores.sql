-- Mean of the non-null model probabilities per admission and head.
SELECT hadm_id, head, any_value(y) AS y, avg(prob) AS prob, CAST(count(prob) AS INTEGER) AS n_models
FROM head_scores GROUP BY hadm_id, head HAVING count(prob) > 0
