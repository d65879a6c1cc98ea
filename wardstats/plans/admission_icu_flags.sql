SELECT a.subject_id, a.hadm_id, CASE WHEN count(i.stay_id) > 0 THEN 1 ELSE 0 END AS icu_flag,
  count(DISTINCT i.stay_id) AS icu_stay_count, min(i.intime) AS first_icu_intime,
  max(i.outtime) AS last_icu_outtime,
  CAST(round(CAST(coalesce(sum(i.los), 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_icu_los_days
FROM admissions a LEFT JOIN icustays i ON a.hadm_id = i.hadm_id
GROUP BY a.subject_id, a.hadm_id
