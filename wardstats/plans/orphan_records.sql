SELECT 'admissions.subject_id->patients' AS relation, CAST(c.subject_id AS BIGINT) AS key_value, count(*) AS orphan_rows FROM admissions c WHERE c.subject_id IS NOT NULL AND c.subject_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL) GROUP BY c.subject_id
UNION ALL
SELECT 'diagnoses_icd.hadm_id->admissions' AS relation, CAST(c.hadm_id AS BIGINT) AS key_value, count(*) AS orphan_rows FROM diagnoses_icd c WHERE c.hadm_id IS NOT NULL AND c.hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY c.hadm_id
UNION ALL
SELECT 'labevents.hadm_id->admissions' AS relation, CAST(c.hadm_id AS BIGINT) AS key_value, count(*) AS orphan_rows FROM labevents c WHERE c.hadm_id IS NOT NULL AND c.hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY c.hadm_id
UNION ALL
SELECT 'labevents.itemid->d_labitems' AS relation, CAST(c.itemid AS BIGINT) AS key_value, count(*) AS orphan_rows FROM labevents c WHERE c.itemid IS NOT NULL AND c.itemid NOT IN (SELECT itemid FROM d_labitems WHERE itemid IS NOT NULL) GROUP BY c.itemid
UNION ALL
SELECT 'transfers.hadm_id->admissions' AS relation, CAST(c.hadm_id AS BIGINT) AS key_value, count(*) AS orphan_rows FROM transfers c WHERE c.hadm_id IS NOT NULL AND c.hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY c.hadm_id
UNION ALL
SELECT 'icustays.hadm_id->admissions' AS relation, CAST(c.hadm_id AS BIGINT) AS key_value, count(*) AS orphan_rows FROM icustays c WHERE c.hadm_id IS NOT NULL AND c.hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY c.hadm_id
