WITH w AS (
WITH s AS (
WITH a AS (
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
), k AS (
  SELECT
    (SELECT count(*) FROM patients)::DOUBLE AS patients,
    (SELECT count(*) FROM admissions)::DOUBLE AS admissions,
    (SELECT count(*) FROM icustays)::DOUBLE AS icu_stays,
    (SELECT count(*) FROM diagnoses_icd)::DOUBLE AS diagnosis_rows,
    (SELECT count(*) FROM labevents)::DOUBLE AS lab_events,
    (SELECT coalesce(sum(mortality_flag), 0) FROM s)::DOUBLE AS hospital_death_admissions,
    (SELECT coalesce(sum(long_los_flag), 0) FROM s)::DOUBLE AS long_los_admissions,
    (SELECT coalesce(sum(icu_flag), 0) FROM s)::DOUBLE AS icu_admissions,
    (SELECT CAST(printf('%.2f', CAST(median(los_days) AS DOUBLE)) AS DOUBLE) FROM s) AS median_los_days
)
SELECT *, (CASE WHEN (admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(hospital_death_admissions AS DOUBLE) / CAST(admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS mortality_rate_pct,
  (CASE WHEN (admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(long_los_admissions AS DOUBLE) / CAST(admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS long_los_rate_pct FROM k
)
SELECT 'patients' AS metric, CAST(patients AS DOUBLE) AS value, 'Rows in the patients table' AS definition FROM w
UNION ALL
SELECT 'admissions' AS metric, CAST(admissions AS DOUBLE) AS value, 'Rows in the admissions table' AS definition FROM w
UNION ALL
SELECT 'icu_stays' AS metric, CAST(icu_stays AS DOUBLE) AS value, 'Rows in the ICU stays table' AS definition FROM w
UNION ALL
SELECT 'diagnosis_rows' AS metric, CAST(diagnosis_rows AS DOUBLE) AS value, 'Rows in the diagnoses table' AS definition FROM w
UNION ALL
SELECT 'lab_events' AS metric, CAST(lab_events AS DOUBLE) AS value, 'Rows in the lab events table' AS definition FROM w
UNION ALL
SELECT 'hospital_death_admissions' AS metric, CAST(hospital_death_admissions AS DOUBLE) AS value, 'Admission records whose in-hospital death flag is set' AS definition FROM w
UNION ALL
SELECT 'mortality_rate_pct' AS metric, CAST(mortality_rate_pct AS DOUBLE) AS value, 'In-hospital deaths per 100 admission rows' AS definition FROM w
UNION ALL
SELECT 'median_los_days' AS metric, CAST(median_los_days AS DOUBLE) AS value, 'Median length of stay in days over admissions with known times' AS definition FROM w
UNION ALL
SELECT 'long_los_admissions' AS metric, CAST(long_los_admissions AS DOUBLE) AS value, 'Admission records with a rounded stay of at least 7 days' AS definition FROM w
UNION ALL
SELECT 'long_los_rate_pct' AS metric, CAST(long_los_rate_pct AS DOUBLE) AS value, 'Long stays per 100 admission rows' AS definition FROM w
UNION ALL
SELECT 'icu_admissions' AS metric, CAST(icu_admissions AS DOUBLE) AS value, 'Admission records with at least one ICU stay' AS definition FROM w
