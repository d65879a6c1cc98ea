WITH s AS (SELECT DISTINCT hadm_id, stay_id, intime, outtime FROM icustays), n AS (
  SELECT s.*, (SELECT t.stay_id FROM s t WHERE t.hadm_id = s.hadm_id AND t.intime > s.intime ORDER BY t.intime, t.stay_id LIMIT 1) AS next_stay_id FROM s
)
SELECT n.stay_id, n.hadm_id, n.next_stay_id, ((epoch_us(m.intime) - epoch_us(n.outtime)) / 1000000.0) / 3600 AS hours_to_next,
  CASE WHEN ((epoch_us(m.intime) - epoch_us(n.outtime)) / 1000000.0) / 3600 BETWEEN 0 AND 72 THEN 1 ELSE 0 END AS bounceback_72h
FROM n LEFT JOIN s m ON m.stay_id = n.next_stay_id AND m.hadm_id = n.hadm_id
WHERE n.outtime IS NOT NULL
