WITH t AS (SELECT DISTINCT ON (transfer_id) transfer_id, subject_id, careunit, intime, outtime FROM transfers
           WHERE careunit IS NOT NULL AND outtime IS NOT NULL AND outtime > intime),
d AS (SELECT t.*, CAST(unnest(generate_series(CAST(intime AS DATE), CAST(outtime - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT careunit, day, count(DISTINCT subject_id) AS patients_present,
  sum(((epoch_us(least(outtime, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(intime, CAST(day AS TIMESTAMP)))) / 1000000.0) / 3600) AS patient_hours
FROM d GROUP BY careunit, day
