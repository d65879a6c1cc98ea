SELECT 'patients' AS table_name, 'subject_id' AS key_columns, count(*) AS row_count, count(DISTINCT row(subject_id)) AS distinct_keys, count(*) - count(DISTINCT row(subject_id)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM patients t
UNION ALL
SELECT 'admissions' AS table_name, 'hadm_id' AS key_columns, count(*) AS row_count, count(DISTINCT row(hadm_id)) AS distinct_keys, count(*) - count(DISTINCT row(hadm_id)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM admissions t
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'hadm_id,seq_num' AS key_columns, count(*) AS row_count, count(DISTINCT row(hadm_id,seq_num)) AS distinct_keys, count(*) - count(DISTINCT row(hadm_id,seq_num)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM diagnoses_icd t
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_code,icd_version' AS key_columns, count(*) AS row_count, count(DISTINCT row(icd_code,icd_version)) AS distinct_keys, count(*) - count(DISTINCT row(icd_code,icd_version)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM d_icd_diagnoses t
UNION ALL
SELECT 'labevents' AS table_name, 'labevent_id' AS key_columns, count(*) AS row_count, count(DISTINCT row(labevent_id)) AS distinct_keys, count(*) - count(DISTINCT row(labevent_id)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM labevents t
UNION ALL
SELECT 'd_labitems' AS table_name, 'itemid' AS key_columns, count(*) AS row_count, count(DISTINCT row(itemid)) AS distinct_keys, count(*) - count(DISTINCT row(itemid)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM d_labitems t
UNION ALL
SELECT 'transfers' AS table_name, 'transfer_id' AS key_columns, count(*) AS row_count, count(DISTINCT row(transfer_id)) AS distinct_keys, count(*) - count(DISTINCT row(transfer_id)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM transfers t
UNION ALL
SELECT 'icustays' AS table_name, 'stay_id' AS key_columns, count(*) AS row_count, count(DISTINCT row(stay_id)) AS distinct_keys, count(*) - count(DISTINCT row(stay_id)) AS surplus_rows, count(*) - count(DISTINCT t) AS exact_repeat_rows FROM icustays t
