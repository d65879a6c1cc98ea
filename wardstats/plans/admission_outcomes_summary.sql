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
), g AS (
  SELECT admission_type, count(DISTINCT hadm_id) AS admissions,
    CAST(sum(mortality_flag) AS BIGINT) AS hospital_death_admissions,
    CAST(sum(long_los_flag) AS BIGINT) AS long_los_admissions,
    CAST(sum(icu_flag) AS BIGINT) AS icu_admissions,
    (round_even((median(los_days)) * 100, 0) / 100) AS median_los_days,
    (round_even((avg(los_days)) * 100, 0) / 100) AS average_los_days,
    CAST(sum(diagnosis_count) AS BIGINT) AS diagnosis_rows,
    CAST(sum(lab_event_count) AS BIGINT) AS lab_events
  FROM s GROUP BY admission_type
)
SELECT *, (CASE WHEN (admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(hospital_death_admissions AS DOUBLE) / CAST(admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS mortality_rate_pct,
  (CASE WHEN (admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(long_los_admissions AS DOUBLE) / CAST(admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS long_los_rate_pct,
  (CASE WHEN (admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(icu_admissions AS DOUBLE) / CAST(admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS icu_admission_rate_pct
FROM g
