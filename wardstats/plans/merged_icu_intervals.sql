WITH s AS (SELECT DISTINCT subject_id, hadm_id, stay_id, intime, outtime FROM icustays WHERE outtime IS NOT NULL),
o AS (SELECT *, max(outtime) OVER (PARTITION BY hadm_id ORDER BY intime, outtime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR intime > prev_end THEN 1 ELSE 0 END) OVER (PARTITION BY hadm_id ORDER BY intime, outtime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o)
SELECT hadm_id, min(intime) AS period_start, min(subject_id) AS subject_id, max(outtime) AS period_end,
  count(DISTINCT stay_id) AS stays, ((epoch_us(max(outtime)) - epoch_us(min(intime))) / 1000000.0) / 86400 AS icu_days
FROM g GROUP BY hadm_id, grp
