-- Per head, positives, negatives and the positive cost weight; each admission counted once.
WITH l AS (SELECT DISTINCT hadm_id, head, y FROM head_scores)
SELECT head, CAST(sum(y) AS BIGINT) AS positives, CAST(count(*) - sum(y) AS BIGINT) AS negatives,
  (count(*) - sum(y)) / greatest(sum(y), 1) AS pos_weight
FROM l GROUP BY head
