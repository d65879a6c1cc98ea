SELECT d.icd_code, d.icd_version, t.long_title, count(*) AS diagnosis_rows,
  count(DISTINCT d.hadm_id) AS distinct_admissions, count(DISTINCT d.subject_id) AS distinct_patients
FROM diagnoses_icd d LEFT JOIN d_icd_diagnoses t ON d.icd_code = t.icd_code AND d.icd_version = t.icd_version
GROUP BY d.icd_code, d.icd_version, t.long_title
