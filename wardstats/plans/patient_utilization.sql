SELECT a.subject_id, count(DISTINCT a.hadm_id) AS admissions,
  CAST(max(CASE WHEN a.hospital_expire_flag = 1 THEN 1 ELSE 0 END) AS INTEGER) AS died_in_hospital,
  count(DISTINCT a.hadm_id) FILTER (WHERE a.hadm_id IN (SELECT hadm_id FROM icustays WHERE hadm_id IS NOT NULL)) AS icu_admissions,
  min((CASE WHEN regexp_full_match(CAST(a.admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(a.admittime AS VARCHAR) AS TIMESTAMP) END)) AS first_admittime, max((CASE WHEN regexp_full_match(CAST(a.admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(a.admittime AS VARCHAR) AS TIMESTAMP) END)) AS last_admittime,
  (SELECT count(*) FROM labevents l WHERE l.subject_id = a.subject_id) AS lab_events
FROM admissions a WHERE a.subject_id IS NOT NULL GROUP BY a.subject_id
