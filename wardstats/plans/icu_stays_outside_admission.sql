WITH a AS (
  SELECT hadm_id,
    min(CASE WHEN regexp_full_match(admittime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(admittime AS TIMESTAMP) END) AS admittime,
    max(CASE WHEN regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(dischtime AS TIMESTAMP) END) AS dischtime
  FROM admissions GROUP BY hadm_id
), s AS (SELECT DISTINCT stay_id, hadm_id, intime, outtime FROM icustays)
SELECT s.stay_id, s.hadm_id, s.intime, s.outtime, a.admittime, a.dischtime,
  CASE WHEN s.intime < a.admittime THEN (epoch_us(a.admittime) - epoch_us(s.intime)) / 1000000.0 / 3600 ELSE 0.0 END AS hours_before_admission,
  CASE WHEN s.outtime > a.dischtime THEN (epoch_us(s.outtime) - epoch_us(a.dischtime)) / 1000000.0 / 3600 ELSE 0.0 END AS hours_after_discharge
FROM s JOIN a ON s.hadm_id = a.hadm_id
WHERE s.intime < a.admittime OR s.outtime > a.dischtime
