SELECT icd_version, icd_code, rank, long_title, distinct_admissions, diagnosis_rows FROM (
  SELECT *, CAST(1 + (SELECT count(*) FROM (SELECT d.icd_code, d.icd_version, t.long_title, count(*) AS diagnosis_rows,
  count(DISTINCT d.hadm_id) AS distinct_admissions, count(DISTINCT d.subject_id) AS distinct_patients
FROM diagnoses_icd d LEFT JOIN d_icd_diagnoses t ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
GROUP BY d.icd_code, d.icd_version, t.long_title
) q WHERE q.icd_code IS NOT NULL AND q.icd_version = p.icd_version AND q.distinct_admissions > p.distinct_admissions) AS INTEGER) AS rank
  FROM (SELECT d.icd_code, d.icd_version, t.long_title, count(*) AS diagnosis_rows,
  count(DISTINCT d.hadm_id) AS distinct_admissions, count(DISTINCT d.subject_id) AS distinct_patients
FROM diagnoses_icd d LEFT JOIN d_icd_diagnoses t ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
GROUP BY d.icd_code, d.icd_version, t.long_title
) p WHERE p.icd_code IS NOT NULL) r WHERE rank <= 10
