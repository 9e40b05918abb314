-- Metrics of each model and head by sex, race and age band, and over all rows.
WITH facts AS (
  SELECT hadm_id, arg_min(gender, rx_row_id) FILTER (WHERE gender IS NOT NULL) AS gender,
    arg_min(race, rx_row_id) FILTER (WHERE race IS NOT NULL) AS race,
    arg_min(anchor_age, rx_row_id) FILTER (WHERE anchor_age IS NOT NULL) AS age
  FROM prescription_rows WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
s AS (
  SELECT r.model, r.head, r.y, r.prob, r.prob >= t.threshold AS alarm, gender, race,
    CASE WHEN age >= 0 AND age < 45 THEN '<45' WHEN age >= 45 AND age < 65 THEN '45-64' WHEN age >= 65 AND age < 75 THEN '65-74'
         WHEN age >= 75 AND age < 85 THEN '75-84' WHEN age >= 85 AND age < 120 THEN '85+' END AS age_band
  FROM ({{scored_rows}}) r LEFT JOIN facts f ON f.hadm_id = r.hadm_id JOIN ({{best_thresholds}}) t ON t.model = r.model AND t.head = r.head),
g AS (
  SELECT *, 'all' AS attribute, 'all' AS value FROM s UNION ALL SELECT *, 'gender', gender FROM s
  UNION ALL SELECT *, 'race', race FROM s UNION ALL SELECT *, 'age_band', age_band FROM s),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, head, attribute, value, prob) - 1) / 2.0 AS r
  FROM g WINDOW w AS (PARTITION BY model, head, attribute, value ORDER BY prob))
SELECT model, head, attribute, value, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN (sum(r) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc,
  avg(alarm::INT) FILTER (WHERE y = 1) AS recall, avg(alarm::INT) FILTER (WHERE y = 0) AS false_alarm_rate, avg(prob) - avg(y) AS calibration_gap
FROM ranked GROUP BY model, head, attribute, value
