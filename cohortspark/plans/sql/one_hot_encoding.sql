-- Indicator columns of four category values (the others follow the same rule).
SELECT subject_id, hadm_id,
  CAST(coalesce(gender = 'F', false) AS INTEGER) AS gender_F, CAST(coalesce(gender = 'M', false) AS INTEGER) AS gender_M,
  CAST(coalesce(insurance = 'Medicare', false) AS INTEGER) AS insurance_Medicare,
  CAST(coalesce(race = 'WHITE', false) AS INTEGER) AS race_WHITE
FROM ({{episode_spine}})
