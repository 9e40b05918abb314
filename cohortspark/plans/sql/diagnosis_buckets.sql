-- Each diagnosis once per matching bucket: cleaned code prefix against the expanded rules.
WITH rules AS ({{diagnosis_rules}})
SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version, r.bucket
FROM diagnoses_icd d
JOIN rules r
  ON d.icd_version = r.version
 AND substr(upper(regexp_replace(d.icd_code, '^\s+|\s+$', '', 'g')), 1, 3) = r.prefix
