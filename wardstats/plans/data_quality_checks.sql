SELECT 'duplicate_subject_id' AS check_name, 'patients' AS table_name, CASE WHEN (SELECT count(*) - count(DISTINCT row(subject_id)) FROM patients) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) - count(DISTINCT row(subject_id)) FROM patients) AS BIGINT) AS issue_count, 'Patient rows beyond the first per subject_id' AS details
UNION ALL
SELECT 'duplicate_hadm_id' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) - count(DISTINCT row(hadm_id)) FROM admissions) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) - count(DISTINCT row(hadm_id)) FROM admissions) AS BIGINT) AS issue_count, 'Admission rows beyond the first per hadm_id' AS details
UNION ALL
SELECT 'missing_required_ids' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) FROM admissions WHERE subject_id IS NULL OR hadm_id IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM admissions WHERE subject_id IS NULL OR hadm_id IS NULL) AS BIGINT) AS issue_count, 'Admission rows without subject_id or hadm_id' AS details
UNION ALL
SELECT 'missing_admission_dates' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) FROM admissions WHERE admittime IS NULL OR dischtime IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM admissions WHERE admittime IS NULL OR dischtime IS NULL) AS BIGINT) AS issue_count, 'Admission rows whose admit or discharge text is empty' AS details
UNION ALL
SELECT 'invalid_admission_dates' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) FROM (SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x WHERE a_ IS NULL OR d_ IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM (SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x WHERE a_ IS NULL OR d_ IS NULL) AS BIGINT) AS issue_count, 'Admission rows whose admit or discharge time is missing or unparseable' AS details
UNION ALL
SELECT 'impossible_negative_los' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) FROM (SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x WHERE d_ < a_) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM (SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x WHERE d_ < a_) AS BIGINT) AS issue_count, 'Admission rows discharged before they were admitted' AS details
UNION ALL
SELECT 'orphan_admission_subject_id' AS check_name, 'admissions' AS table_name, CASE WHEN (SELECT count(*) FROM admissions c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id IS NOT DISTINCT FROM c.subject_id)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM admissions c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id IS NOT DISTINCT FROM c.subject_id)) AS BIGINT) AS issue_count, 'Admission rows whose subject_id has no patient' AS details
UNION ALL
SELECT 'orphan_diagnosis_hadm_id' AS check_name, 'diagnoses_icd' AS table_name, CASE WHEN (SELECT count(*) FROM diagnoses_icd c WHERE NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id IS NOT DISTINCT FROM c.hadm_id)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM diagnoses_icd c WHERE NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id IS NOT DISTINCT FROM c.hadm_id)) AS BIGINT) AS issue_count, 'Diagnosis rows whose hadm_id has no admission' AS details
UNION ALL
SELECT 'orphan_lab_hadm_id' AS check_name, 'labevents' AS table_name, CASE WHEN (SELECT count(*) FROM labevents c WHERE c.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM labevents c WHERE c.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)) AS BIGINT) AS issue_count, 'Lab rows with an hadm_id that has no admission' AS details
UNION ALL
SELECT 'orphan_lab_itemid' AS check_name, 'labevents' AS table_name, CASE WHEN (SELECT count(*) FROM labevents c WHERE NOT EXISTS (SELECT 1 FROM d_labitems p WHERE p.itemid IS NOT DISTINCT FROM c.itemid)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM labevents c WHERE NOT EXISTS (SELECT 1 FROM d_labitems p WHERE p.itemid IS NOT DISTINCT FROM c.itemid)) AS BIGINT) AS issue_count, 'Lab rows whose itemid is not in the lab dictionary' AS details
UNION ALL
SELECT 'orphan_transfer_hadm_id' AS check_name, 'transfers' AS table_name, CASE WHEN (SELECT count(*) FROM transfers c WHERE c.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM transfers c WHERE c.hadm_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)) AS BIGINT) AS issue_count, 'Transfer rows with an hadm_id that has no admission' AS details
UNION ALL
SELECT 'orphan_icu_hadm_id' AS check_name, 'icustays' AS table_name, CASE WHEN (SELECT count(*) FROM icustays c WHERE NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id IS NOT DISTINCT FROM c.hadm_id)) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM icustays c WHERE NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id IS NOT DISTINCT FROM c.hadm_id)) AS BIGINT) AS issue_count, 'ICU stay rows whose hadm_id has no admission' AS details
UNION ALL
SELECT 'missing_lab_numeric_value' AS check_name, 'labevents' AS table_name, CASE WHEN (SELECT count(*) FROM labevents WHERE valuenum IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT count(*) FROM labevents WHERE valuenum IS NULL) AS BIGINT) AS issue_count, 'Lab rows without a numeric value; monitored, not an error' AS details
UNION ALL
SELECT 'long_los_threshold_check' AS check_name, 'admissions_summary' AS table_name, CASE WHEN (SELECT coalesce(sum(long_los_flag), 0) FROM (WITH a AS (
  SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS at_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS dt_ FROM admissions
), s AS (
  SELECT *, (round_even((((epoch_us(dt_) - epoch_us(at_)) / 1000000.0) / 86400) * 100, 0) / 100) AS los FROM a
)
SELECT s.subject_id, s.hadm_id, p.gender, p.anchor_age, s.at_ AS admittime, s.dt_ AS dischtime,
  s.los AS los_days,
  CASE WHEN s.los >= 7 THEN 1 ELSE 0 END AS long_los_flag,
  coalesce(s.hospital_expire_flag, 0) AS mortality_flag,
  CASE WHEN (SELECT count(DISTINCT stay_id) FROM icustays i WHERE i.hadm_id = s.hadm_id) > 0 THEN 1 ELSE 0 END AS icu_flag,
  (SELECT count(DISTINCT stay_id) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS icu_stay_count,
  coalesce((SELECT sum(los) FROM icustays i WHERE i.hadm_id = s.hadm_id), 0.0) AS total_icu_los_days,
  (SELECT count(*) FROM diagnoses_icd d WHERE d.hadm_id = s.hadm_id) AS diagnosis_count,
  (SELECT count(*) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS lab_event_count,
  (SELECT count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS abnormal_lab_count,
  (SELECT count(*) FILTER (WHERE l.valuenum IS NULL) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS missing_lab_value_count,
  s.admission_type, s.admission_location, s.discharge_location, s.insurance, s.language,
  s.marital_status, s.race, p.anchor_year, p.anchor_year_group,
  (SELECT min(intime) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS first_icu_intime,
  (SELECT max(outtime) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS last_icu_outtime
FROM s LEFT JOIN patients p ON s.subject_id = p.subject_id
) s) = 0 THEN 'PASS' ELSE 'WARN' END AS status, CAST((SELECT coalesce(sum(long_los_flag), 0) FROM (WITH a AS (
  SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS at_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS dt_ FROM admissions
), s AS (
  SELECT *, (round_even((((epoch_us(dt_) - epoch_us(at_)) / 1000000.0) / 86400) * 100, 0) / 100) AS los FROM a
)
SELECT s.subject_id, s.hadm_id, p.gender, p.anchor_age, s.at_ AS admittime, s.dt_ AS dischtime,
  s.los AS los_days,
  CASE WHEN s.los >= 7 THEN 1 ELSE 0 END AS long_los_flag,
  coalesce(s.hospital_expire_flag, 0) AS mortality_flag,
  CASE WHEN (SELECT count(DISTINCT stay_id) FROM icustays i WHERE i.hadm_id = s.hadm_id) > 0 THEN 1 ELSE 0 END AS icu_flag,
  (SELECT count(DISTINCT stay_id) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS icu_stay_count,
  coalesce((SELECT sum(los) FROM icustays i WHERE i.hadm_id = s.hadm_id), 0.0) AS total_icu_los_days,
  (SELECT count(*) FROM diagnoses_icd d WHERE d.hadm_id = s.hadm_id) AS diagnosis_count,
  (SELECT count(*) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS lab_event_count,
  (SELECT count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS abnormal_lab_count,
  (SELECT count(*) FILTER (WHERE l.valuenum IS NULL) FROM labevents l WHERE l.hadm_id = s.hadm_id) AS missing_lab_value_count,
  s.admission_type, s.admission_location, s.discharge_location, s.insurance, s.language,
  s.marital_status, s.race, p.anchor_year, p.anchor_year_group,
  (SELECT min(intime) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS first_icu_intime,
  (SELECT max(outtime) FROM icustays i WHERE i.hadm_id = s.hadm_id) AS last_icu_outtime
FROM s LEFT JOIN patients p ON s.subject_id = p.subject_id
) s) AS BIGINT) AS issue_count, 'Admission records with a stay of 7 days or more; monitored' AS details
