SELECT subject_id, hadm_id, coalesce(hospital_expire_flag, 0) AS mortality_flag FROM admissions
