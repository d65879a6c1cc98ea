SELECT 'duplicate_subject_id' AS check_name, 'patients' AS table_name,
  (SELECT count(*) FROM (SELECT subject_id FROM patients GROUP BY subject_id HAVING count(*) > 1)) AS issue_count, 'subject_id values appearing in more than one patient row' AS details
UNION ALL SELECT 'duplicate_hadm_id', 'admissions',
  (SELECT count(*) FROM (SELECT hadm_id FROM admissions GROUP BY hadm_id HAVING count(*) > 1)), 'hadm_id values appearing in more than one admission row'
UNION ALL SELECT 'invalid_or_missing_admission_dates', 'admissions',
  (SELECT count(*) FROM (SELECT (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions)
   WHERE a_ IS NULL OR d_ IS NULL OR d_ < a_), 'Admission rows with a missing, unparseable or reversed time'
UNION ALL SELECT 'orphan_admission_subject_id', 'admissions',
  (SELECT count(*) FROM admissions a WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = a.subject_id)), 'Admission rows without a matching patient'
UNION ALL SELECT 'orphan_diagnosis_hadm_id', 'diagnoses_icd',
  (SELECT count(*) FROM diagnoses_icd d WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = d.hadm_id)), 'Diagnosis rows without a matching admission'
UNION ALL SELECT 'orphan_lab_hadm_id', 'labevents',
  (SELECT count(*) FROM labevents l WHERE l.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = l.hadm_id)), 'Lab rows with an hadm_id but no matching admission'
UNION ALL SELECT 'orphan_icu_hadm_id', 'icustays',
  (SELECT count(*) FROM icustays i WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = i.hadm_id)), 'ICU stay rows without a matching admission'
