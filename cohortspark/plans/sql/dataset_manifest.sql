-- Feature scaler state and target class counts and weights of the 8-target training set.
WITH c AS ({{episode_bucket_counts}}), w AS ({{class_weights}})
SELECT 'feature' AS kind, 0 AS position, 'anchor_age' AS name, coalesce(avg(anchor_age), 0) AS mean, CASE WHEN coalesce(stddev_pop(anchor_age), 0) = 0 THEN 1 ELSE stddev_pop(anchor_age) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 1 AS position, 'n_drugs' AS name, coalesce(avg(n_drugs), 0) AS mean, CASE WHEN coalesce(stddev_pop(n_drugs), 0) = 0 THEN 1 ELSE stddev_pop(n_drugs) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 2 AS position, 'n_routes' AS name, coalesce(avg(n_routes), 0) AS mean, CASE WHEN coalesce(stddev_pop(n_routes), 0) = 0 THEN 1 ELSE stddev_pop(n_routes) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 3 AS position, 'ACE_Inhibitors' AS name, coalesce(avg(ACE_Inhibitors), 0) AS mean, CASE WHEN coalesce(stddev_pop(ACE_Inhibitors), 0) = 0 THEN 1 ELSE stddev_pop(ACE_Inhibitors) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 4 AS position, 'Beta_Blockers' AS name, coalesce(avg(Beta_Blockers), 0) AS mean, CASE WHEN coalesce(stddev_pop(Beta_Blockers), 0) = 0 THEN 1 ELSE stddev_pop(Beta_Blockers) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 5 AS position, 'Statins' AS name, coalesce(avg(Statins), 0) AS mean, CASE WHEN coalesce(stddev_pop(Statins), 0) = 0 THEN 1 ELSE stddev_pop(Statins) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 6 AS position, 'Anticoagulants' AS name, coalesce(avg(Anticoagulants), 0) AS mean, CASE WHEN coalesce(stddev_pop(Anticoagulants), 0) = 0 THEN 1 ELSE stddev_pop(Anticoagulants) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 7 AS position, 'Diuretics' AS name, coalesce(avg(Diuretics), 0) AS mean, CASE WHEN coalesce(stddev_pop(Diuretics), 0) = 0 THEN 1 ELSE stddev_pop(Diuretics) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'feature' AS kind, 8 AS position, 'Calcium_Channel_Blockers' AS name, coalesce(avg(Calcium_Channel_Blockers), 0) AS mean, CASE WHEN coalesce(stddev_pop(Calcium_Channel_Blockers), 0) = 0 THEN 1 ELSE stddev_pop(Calcium_Channel_Blockers) END AS scale, NULL::BIGINT AS "count", NULL::DOUBLE AS weight FROM c
  UNION ALL SELECT 'target', "index", target, NULL, NULL, "count", weight FROM w
