WITH t AS (
  SELECT DISTINCT ON (transfer_id) transfer_id, subject_id, careunit,
    (epoch_us(outtime) - epoch_us(intime)) / 1000000.0 / 3600 AS hours
  FROM transfers
  WHERE careunit IS NOT NULL AND outtime IS NOT NULL AND outtime > intime
)
SELECT careunit, count(*) AS stays, count(DISTINCT subject_id) AS patients, sum(hours) AS total_hours,
  quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM t GROUP BY careunit
