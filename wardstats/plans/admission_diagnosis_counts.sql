SELECT a.subject_id, a.hadm_id, count(d.icd_code) AS diagnosis_count
FROM admissions a LEFT JOIN diagnoses_icd d ON a.hadm_id = d.hadm_id
GROUP BY a.subject_id, a.hadm_id
