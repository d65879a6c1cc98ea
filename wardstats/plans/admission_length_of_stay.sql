SELECT subject_id, hadm_id, at_ AS admittime, dt_ AS dischtime,
  (sign(((epoch_us(dt_) - epoch_us(at_)) / 1000000.0)) * floor((abs(((epoch_us(dt_) - epoch_us(at_)) / 1000000.0)) + 432) / 864) / 100.0) AS los_days,
  CASE WHEN dt_ < at_ THEN 1 ELSE 0 END AS negative_los_flag,
  CASE WHEN ((epoch_us(dt_) - epoch_us(at_)) / 1000000.0) >= 7 * 86400 THEN 1 ELSE 0 END AS long_los_flag
FROM (SELECT subject_id, hadm_id, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS at_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS dt_ FROM admissions) a
