WITH fates_patients AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY subject_id) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN false THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM patients)
), kept_patients AS (SELECT * FROM fates_patients WHERE fate = 'kept'), fates_d_icd_diagnoses AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY icd_code, icd_version) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN false THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM d_icd_diagnoses)
), kept_d_icd_diagnoses AS (SELECT * FROM fates_d_icd_diagnoses WHERE fate = 'kept'), fates_d_labitems AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY itemid) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN false THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM d_labitems)
), kept_d_labitems AS (SELECT * FROM fates_d_labitems WHERE fate = 'kept'), fates_admissions AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY hadm_id) > 1 THEN 'conflicts'
    WHEN subject_id IS NULL OR (CASE WHEN regexp_full_match(admittime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(admittime AS TIMESTAMP) END) IS NULL OR (CASE WHEN regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(dischtime AS TIMESTAMP) END) IS NULL OR (CASE WHEN regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(dischtime AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(admittime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(admittime AS TIMESTAMP) END) THEN 'invalid'
    WHEN subject_id NOT IN (SELECT subject_id FROM kept_patients) THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM admissions)
), kept_admissions AS (SELECT * FROM fates_admissions WHERE fate = 'kept'), fates_diagnoses_icd AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY hadm_id, seq_num) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN hadm_id NOT IN (SELECT hadm_id FROM kept_admissions) THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM diagnoses_icd)
), kept_diagnoses_icd AS (SELECT * FROM fates_diagnoses_icd WHERE fate = 'kept'), fates_icustays AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY stay_id) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN hadm_id NOT IN (SELECT hadm_id FROM kept_admissions) THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM icustays)
), kept_icustays AS (SELECT * FROM fates_icustays WHERE fate = 'kept'), fates_transfers AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY transfer_id) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN hadm_id NOT IN (SELECT hadm_id FROM kept_admissions) THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM transfers)
), kept_transfers AS (SELECT * FROM fates_transfers WHERE fate = 'kept'), fates_labevents AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY labevent_id) > 1 THEN 'conflicts'
    WHEN false THEN 'invalid'
    WHEN hadm_id NOT IN (SELECT hadm_id FROM kept_admissions) OR itemid NOT IN (SELECT itemid FROM kept_d_labitems) THEN 'orphans' ELSE 'kept' END AS fate
  FROM (SELECT DISTINCT * FROM labevents)
), kept_labevents AS (SELECT * FROM fates_labevents WHERE fate = 'kept')
SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS rows_read, (SELECT count(*) FROM patients) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_patients
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, (SELECT count(*) FROM d_icd_diagnoses) AS rows_read, (SELECT count(*) FROM d_icd_diagnoses) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_d_icd_diagnoses
UNION ALL
SELECT 'd_labitems' AS table_name, (SELECT count(*) FROM d_labitems) AS rows_read, (SELECT count(*) FROM d_labitems) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_d_labitems
UNION ALL
SELECT 'admissions' AS table_name, (SELECT count(*) FROM admissions) AS rows_read, (SELECT count(*) FROM admissions) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_admissions
UNION ALL
SELECT 'diagnoses_icd' AS table_name, (SELECT count(*) FROM diagnoses_icd) AS rows_read, (SELECT count(*) FROM diagnoses_icd) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_diagnoses_icd
UNION ALL
SELECT 'icustays' AS table_name, (SELECT count(*) FROM icustays) AS rows_read, (SELECT count(*) FROM icustays) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_icustays
UNION ALL
SELECT 'transfers' AS table_name, (SELECT count(*) FROM transfers) AS rows_read, (SELECT count(*) FROM transfers) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_transfers
UNION ALL
SELECT 'labevents' AS table_name, (SELECT count(*) FROM labevents) AS rows_read, (SELECT count(*) FROM labevents) - count(*) AS repeats,
  count(*) FILTER (WHERE fate = 'conflicts') AS conflicts, count(*) FILTER (WHERE fate = 'invalid') AS invalid,
  count(*) FILTER (WHERE fate = 'orphans') AS orphans, count(*) FILTER (WHERE fate = 'kept') AS kept FROM fates_labevents
