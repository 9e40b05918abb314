-- Event-by-horizon labels and censoring per admission from the spine with lab summaries.
WITH s AS ({{episode_spine}}), l AS ({{lab_signal_summary}}),
p AS (SELECT s.subject_id, s.hadm_id, s.admittime AS t, s.dischtime AS d, s.hospital_expire_flag AS dead,
        coalesce(l.Troponin_mean >= 0.04, false) OR coalesce(l.CK_MB_mean >= 5, false) AS ami,
        coalesce(l.BNP_mean >= 100, false) OR coalesce(l.NT_proBNP_mean >= 125, false) AS hf,
        CAST(coalesce(l.Lactate_mean >= 2, false) AS INTEGER)
          + CAST(coalesce(l.Glucose_mean <= 70 OR l.Glucose_mean >= 180, false) AS INTEGER) AS score
      FROM s LEFT JOIN l ON s.subject_id = l.subject_id AND s.hadm_id = l.hadm_id WHERE s.admittime IS NOT NULL),
f AS (SELECT subject_id, min(t) FILTER (WHERE ami) AS ami_t, min(t) FILTER (WHERE hf) AS hf_t, max(t) AS last_t
      FROM p GROUP BY subject_id),
h(horizon, hours) AS (VALUES ('24h', 24), ('48h', 48), ('7d', 168), ('30d', 720)),
x AS (SELECT p.*, f.ami_t, f.hf_t, f.last_t, h.horizon, p.t + to_hours(h.hours) AS up FROM p JOIN f USING (subject_id) CROSS JOIN h)
SELECT subject_id, hadm_id, 'Acute_MI' AS event, horizon, CAST(coalesce(t < ami_t AND ami_t <= up, false) AS INTEGER) AS y, up > last_t AS censored FROM x
UNION ALL SELECT subject_id, hadm_id, 'Heart_Failure', horizon, CAST(coalesce(t < hf_t AND hf_t <= up, false) AS INTEGER), up > last_t FROM x
UNION ALL SELECT subject_id, hadm_id, 'Deterioration', horizon, CAST(score >= 2 AND NOT coalesce(t < d AND d <= up, false) AS INTEGER), up > last_t FROM x
UNION ALL SELECT subject_id, hadm_id, 'Discharge', horizon, CAST(coalesce(t < d AND d <= up, false) AS INTEGER), up > last_t FROM x
UNION ALL SELECT subject_id, hadm_id, 'Death', horizon, CAST(coalesce(dead = 1 AND t < d AND d <= up, false) AS INTEGER), up > last_t FROM x
