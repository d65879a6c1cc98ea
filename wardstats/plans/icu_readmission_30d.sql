WITH r AS (
WITH s AS (SELECT hadm_id, min(subject_id) AS subject_id, min(a_) AS admittime, max(d_) AS dischtime FROM
  (SELECT subject_id, hadm_id, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x
  WHERE subject_id IS NOT NULL AND a_ IS NOT NULL AND d_ IS NOT NULL  GROUP BY hadm_id), n AS (
  SELECT s.*, (SELECT t.hadm_id FROM s t WHERE t.subject_id = s.subject_id AND t.admittime > s.admittime ORDER BY t.admittime, t.hadm_id LIMIT 1) AS next_hadm_id
  FROM s
)
SELECT n.subject_id, n.hadm_id, n.admittime, n.dischtime, n.next_hadm_id,
  ((epoch_us(m.admittime) - epoch_us(n.dischtime)) / 1000000.0) / 86400 AS days_to_next,
  CASE WHEN ((epoch_us(m.admittime) - epoch_us(n.dischtime)) / 1000000.0) / 86400 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmitted_30d
FROM n LEFT JOIN s m ON m.hadm_id = n.next_hadm_id
), i AS (SELECT DISTINCT hadm_id FROM icustays WHERE hadm_id IS NOT NULL)
SELECT r.subject_id, r.hadm_id, r.dischtime, r.next_hadm_id, r.days_to_next,
  CASE WHEN r.next_hadm_id IN (SELECT hadm_id FROM i) THEN 1 ELSE 0 END AS next_has_icu,
  CASE WHEN r.readmitted_30d = 1 AND r.next_hadm_id IN (SELECT hadm_id FROM i) THEN 1 ELSE 0 END AS icu_readmitted_30d
FROM r WHERE r.hadm_id IN (SELECT hadm_id FROM i)
