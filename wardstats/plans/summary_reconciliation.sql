WITH e AS (
  SELECT a.hadm_id FROM admissions a GROUP BY a.hadm_id
  HAVING count(*) = 1 AND (SELECT count(*) FROM patients p WHERE p.subject_id = any_value(a.subject_id)) <= 1
), s AS (SELECT * FROM (WITH a AS (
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
) x WHERE hadm_id IN (SELECT hadm_id FROM e)),
v AS (SELECT * FROM (SELECT a.subject_id, a.hadm_id, p.gender, p.anchor_age, (CASE WHEN regexp_full_match(CAST(a.admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(a.admittime AS VARCHAR) AS TIMESTAMP) END) AS admittime,
  (CASE WHEN regexp_full_match(CAST(a.dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(a.dischtime AS VARCHAR) AS TIMESTAMP) END) AS dischtime, los.los_days, los.long_los_flag, m.mortality_flag,
  icu.icu_flag, icu.icu_stay_count, icu.total_icu_los_days, dx.diagnosis_count,
  lab.lab_event_count, lab.abnormal_lab_count, lab.missing_numeric_lab_value_count,
  a.admission_type, a.admission_location, a.discharge_location, a.insurance, a.language,
  a.marital_status, a.race
FROM admissions a
LEFT JOIN patients p ON a.subject_id = p.subject_id
LEFT JOIN (
SELECT subject_id, hadm_id, at_ AS admittime, dt_ AS dischtime,
  (sign(((epoch_us(dt_) - epoch_us(at_)) / 1000000.0)) * floor((abs(((epoch_us(dt_) - epoch_us(at_)) / 1000000.0)) + 432) / 864) / 100.0) AS los_days,
  CASE WHEN dt_ < at_ THEN 1 ELSE 0 END AS negative_los_flag,
  CASE WHEN ((epoch_us(dt_) - epoch_us(at_)) / 1000000.0) >= 7 * 86400 THEN 1 ELSE 0 END AS long_los_flag
FROM (SELECT subject_id, hadm_id, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS at_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS dt_ FROM admissions) a
) los ON a.hadm_id = los.hadm_id
LEFT JOIN (SELECT subject_id, hadm_id, coalesce(hospital_expire_flag, 0) AS mortality_flag FROM admissions) m ON a.hadm_id = m.hadm_id
LEFT JOIN (
SELECT a.subject_id, a.hadm_id, CASE WHEN count(i.stay_id) > 0 THEN 1 ELSE 0 END AS icu_flag,
  count(DISTINCT i.stay_id) AS icu_stay_count, min(i.intime) AS first_icu_intime,
  max(i.outtime) AS last_icu_outtime,
  CAST(round(CAST(coalesce(sum(i.los), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_icu_los_days
FROM admissions a LEFT JOIN icustays i ON a.hadm_id = i.hadm_id
GROUP BY a.subject_id, a.hadm_id
) icu ON a.hadm_id = icu.hadm_id
LEFT JOIN (
SELECT a.subject_id, a.hadm_id, count(d.icd_code) AS diagnosis_count
FROM admissions a LEFT JOIN diagnoses_icd d ON a.hadm_id = d.hadm_id
GROUP BY a.subject_id, a.hadm_id
) dx ON a.hadm_id = dx.hadm_id
LEFT JOIN (
SELECT a.subject_id, a.hadm_id, count(l.itemid) AS lab_event_count,
  count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS abnormal_lab_count,
  count(*) FILTER (WHERE l.valuenum IS NULL) AS missing_numeric_lab_value_count,
  min(l.charttime) AS first_lab_charttime, max(l.charttime) AS last_lab_charttime
FROM admissions a LEFT JOIN labevents l ON a.hadm_id = l.hadm_id
GROUP BY a.subject_id, a.hadm_id
) lab ON a.hadm_id = lab.hadm_id
) y WHERE hadm_id IN (SELECT hadm_id FROM e)),
c AS (SELECT s.hadm_id, 'los_days' AS column_name, CAST(s.los_days AS DOUBLE) AS script_value, CAST(v.los_days AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'long_los_flag' AS column_name, CAST(s.long_los_flag AS DOUBLE) AS script_value, CAST(v.long_los_flag AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'total_icu_los_days' AS column_name, CAST(s.total_icu_los_days AS DOUBLE) AS script_value, CAST(v.total_icu_los_days AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'diagnosis_count' AS column_name, CAST(s.diagnosis_count AS DOUBLE) AS script_value, CAST(v.diagnosis_count AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'lab_event_count' AS column_name, CAST(s.lab_event_count AS DOUBLE) AS script_value, CAST(v.lab_event_count AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'abnormal_lab_count' AS column_name, CAST(s.abnormal_lab_count AS DOUBLE) AS script_value, CAST(v.abnormal_lab_count AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id
UNION ALL
SELECT s.hadm_id, 'missing_lab_value_count' AS column_name, CAST(s.missing_lab_value_count AS DOUBLE) AS script_value, CAST(v.missing_numeric_lab_value_count AS DOUBLE) AS view_value FROM s JOIN v ON s.hadm_id = v.hadm_id)
SELECT * FROM c
WHERE (script_value IS NULL) <> (view_value IS NULL)
   OR (script_value IS NOT NULL AND view_value IS NOT NULL AND round(script_value, 6) <> round(view_value, 6))
