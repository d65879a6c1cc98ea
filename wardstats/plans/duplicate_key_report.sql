SELECT 'patients' AS table_name, CAST(subject_id AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM patients t GROUP BY subject_id HAVING count(*) > 1
UNION ALL
SELECT 'admissions' AS table_name, CAST(hadm_id AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM admissions t GROUP BY hadm_id HAVING count(*) > 1
UNION ALL
SELECT 'labevents' AS table_name, CAST(labevent_id AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM labevents t GROUP BY labevent_id HAVING count(*) > 1
UNION ALL
SELECT 'd_labitems' AS table_name, CAST(itemid AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM d_labitems t GROUP BY itemid HAVING count(*) > 1
UNION ALL
SELECT 'transfers' AS table_name, CAST(transfer_id AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM transfers t GROUP BY transfer_id HAVING count(*) > 1
UNION ALL
SELECT 'icustays' AS table_name, CAST(stay_id AS BIGINT) AS key_value, count(*) AS copies, count(DISTINCT t) AS distinct_rows FROM icustays t GROUP BY stay_id HAVING count(*) > 1
