WITH s AS (SELECT hadm_id, min(subject_id) AS subject_id, min(a_) AS admittime, max(d_) AS dischtime FROM
  (SELECT subject_id, hadm_id, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x
  WHERE subject_id IS NOT NULL AND a_ IS NOT NULL AND d_ IS NOT NULL AND d_ >= a_ GROUP BY hadm_id),
o AS (SELECT *, max(dischtime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR admittime > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o)
SELECT subject_id, min(admittime) AS episode_start, max(dischtime) AS episode_end, count(*) AS admissions,
  arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id
FROM g GROUP BY subject_id, grp
