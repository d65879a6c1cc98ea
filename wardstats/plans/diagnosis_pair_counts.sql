WITH c AS (SELECT DISTINCT hadm_id, icd_code, icd_version FROM diagnoses_icd WHERE hadm_id IS NOT NULL AND icd_code IS NOT NULL)
SELECT a.icd_code AS code_a, a.icd_version AS version_a, b.icd_code AS code_b, b.icd_version AS version_b, count(*) AS admissions
FROM c a JOIN c b ON a.hadm_id = b.hadm_id AND (a.icd_code < b.icd_code OR (a.icd_code = b.icd_code AND a.icd_version < b.icd_version))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
