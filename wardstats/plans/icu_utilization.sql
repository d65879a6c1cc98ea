SELECT i.subject_id, i.hadm_id, i.stay_id, i.intime, i.outtime, (round_even((i.los) * 100, 0) / 100) AS icu_los_days,
       a.admission_type, a.hospital_expire_flag
FROM icustays i LEFT JOIN admissions a ON i.hadm_id = a.hadm_id
