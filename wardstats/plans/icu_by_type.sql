WITH u AS (
SELECT i.subject_id, i.hadm_id, i.stay_id, i.intime, i.outtime, (round_even((i.los) * 100, 0) / 100) AS icu_los_days,
       a.admission_type, a.hospital_expire_flag
FROM icustays i LEFT JOIN admissions a ON i.hadm_id = a.hadm_id
), g AS (
  SELECT admission_type, count(DISTINCT stay_id) AS icu_stays, count(DISTINCT hadm_id) AS distinct_admissions,
    (round_even((median(icu_los_days)) * 100, 0) / 100) AS median_icu_los_days,
    (round_even((avg(icu_los_days)) * 100, 0) / 100) AS average_icu_los_days,
    CAST(coalesce(sum(hospital_expire_flag), 0) AS BIGINT) AS hospital_death_admissions
  FROM u GROUP BY admission_type
)
SELECT *, (CASE WHEN (distinct_admissions) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(hospital_death_admissions AS DOUBLE) / CAST(distinct_admissions AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS icu_mortality_rate_pct FROM g
