SELECT 'patients' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "gender" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "anchor_age" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "anchor_age" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_year' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "anchor_year" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "anchor_year" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_year_group' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "anchor_year_group" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "anchor_year_group" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dod' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dod" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "dod" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM patients
UNION ALL
SELECT 'admissions' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'hadm_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hadm_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hadm_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admittime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "admittime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "admittime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'dischtime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dischtime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "dischtime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'deathtime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "deathtime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "deathtime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "admission_type" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "admission_type" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "admission_location" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "admission_location" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'discharge_location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "discharge_location" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "discharge_location" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'insurance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "insurance" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "insurance" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'language' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "language" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "language" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'marital_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "marital_status" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "marital_status" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'race' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "race" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "race" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'hospital_expire_flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hospital_expire_flag" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hospital_expire_flag" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM admissions
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'hadm_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hadm_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hadm_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'seq_num' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "seq_num" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "seq_num" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'icd_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "icd_code" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "icd_code" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'icd_version' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "icd_version" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "icd_version" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM diagnoses_icd
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "icd_code" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "icd_code" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_icd_diagnoses
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_version' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "icd_version" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "icd_version" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_icd_diagnoses
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'long_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "long_title" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "long_title" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_icd_diagnoses
UNION ALL
SELECT 'labevents' AS table_name, 'labevent_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "labevent_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "labevent_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'hadm_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hadm_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hadm_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'specimen_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "specimen_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "specimen_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'itemid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "itemid" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "itemid" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'charttime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "charttime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "charttime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'storetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "storetime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "storetime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "value" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "value" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'valuenum' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "valuenum" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "valuenum" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'valueuom' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "valueuom" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "valueuom" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'ref_range_lower' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ref_range_lower" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "ref_range_lower" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'ref_range_upper' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ref_range_upper" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "ref_range_upper" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'flag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "flag" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "flag" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'priority' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "priority" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "priority" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'comments' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "comments" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "comments" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM labevents
UNION ALL
SELECT 'd_labitems' AS table_name, 'itemid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "itemid" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "itemid" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_labitems
UNION ALL
SELECT 'd_labitems' AS table_name, 'label' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "label" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "label" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_labitems
UNION ALL
SELECT 'd_labitems' AS table_name, 'fluid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "fluid" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "fluid" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_labitems
UNION ALL
SELECT 'd_labitems' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "category" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "category" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM d_labitems
UNION ALL
SELECT 'transfers' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'hadm_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hadm_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hadm_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'transfer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "transfer_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "transfer_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'eventtype' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "eventtype" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "eventtype" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'careunit' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "careunit" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "careunit" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'intime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "intime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "intime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'transfers' AS table_name, 'outtime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "outtime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "outtime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM transfers
UNION ALL
SELECT 'icustays' AS table_name, 'subject_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "subject_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "subject_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'hadm_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "hadm_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "hadm_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'stay_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "stay_id" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "stay_id" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'first_careunit' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "first_careunit" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "first_careunit" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'last_careunit' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "last_careunit" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "last_careunit" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'intime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "intime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "intime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'outtime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "outtime" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "outtime" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'los' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "los" IS NULL) AS null_count, (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE "los" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS null_rate_pct FROM icustays
