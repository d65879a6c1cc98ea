WITH s AS (
  SELECT a.hadm_id, a.admission_type, p.gender, floor(p.anchor_age / 10) AS age_band,
    coalesce(a.hospital_expire_flag, 0) AS died,
    (SELECT t.careunit FROM transfers t WHERE t.hadm_id = a.hadm_id AND t.eventtype = 'admit'
       AND t.careunit IS NOT NULL ORDER BY t.intime, t.transfer_id LIMIT 1) AS careunit
  FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
), r AS (
  SELECT *, avg(died) OVER (PARTITION BY admission_type, gender, age_band) AS risk FROM s
)
SELECT careunit, count(*) AS admission_rows, CAST(sum(died) AS BIGINT) AS deaths, sum(risk) AS expected_deaths,
  CASE WHEN sum(risk) > 0 THEN sum(died) / sum(risk) END AS observed_to_expected
FROM r GROUP BY careunit
