WITH counted AS (
  SELECT 'admission_outcomes_summary' AS table_name, admission_type, NULL AS icd_code, NULL AS icd_version,
    NULL AS itemid, count(DISTINCT subject_id) AS patients FROM admissions GROUP BY admission_type
  UNION ALL
  SELECT 'icu_utilization_summary', admission_type, NULL, NULL, NULL, count(DISTINCT i.subject_id)
  FROM icustays i LEFT JOIN admissions a USING (hadm_id) GROUP BY admission_type
  UNION ALL
  SELECT 'diagnosis_profile', NULL, icd_code, icd_version, NULL, count(DISTINCT subject_id)
  FROM diagnoses_icd GROUP BY icd_code, icd_version
  UNION ALL
  SELECT 'lab_summary', NULL, NULL, NULL, itemid, count(DISTINCT subject_id) FROM labevents GROUP BY itemid
), sized AS (
  SELECT *, count(*) FILTER (WHERE patients < 10) OVER (PARTITION BY table_name) AS small,
    min(patients) FILTER (WHERE patients >= 10) OVER (PARTITION BY table_name) AS next_fewest FROM counted
)
SELECT table_name, admission_type, icd_code, icd_version, itemid, patients,
  CASE WHEN patients < 10 OR (small = 1 AND patients = next_fewest) THEN 0 ELSE 1 END AS released
FROM sized
