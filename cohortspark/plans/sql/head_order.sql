-- The eight score heads with their index.
SELECT * FROM (VALUES ('coronary', 0), ('arrhythmia', 1), ('heart_failure', 2), ('cerebrovascular', 3),
  ('thromboembolic', 4), ('valvular', 5), ('structural', 6), ('vascular_other', 7)) AS t(head, idx)
