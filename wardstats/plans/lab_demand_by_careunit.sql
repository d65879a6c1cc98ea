WITH labs AS (
  SELECT labevent_id, any_value(subject_id) AS subject_id, any_value(charttime) AS charttime,
    bool_or(lower(coalesce(flag, '')) = 'abnormal') AS abnormal
  FROM labevents GROUP BY labevent_id
), stays AS (
  SELECT DISTINCT ON (transfer_id) transfer_id, subject_id, careunit, intime, outtime FROM transfers
  WHERE careunit IS NOT NULL AND outtime IS NOT NULL AND intime < outtime
), placed AS (
  SELECT l.*, (SELECT s.careunit FROM stays s WHERE s.subject_id = l.subject_id
                 AND s.intime <= l.charttime AND l.charttime < s.outtime
               ORDER BY s.intime DESC, s.transfer_id DESC LIMIT 1) AS careunit
  FROM labs l
), units AS (
  SELECT careunit, sum(epoch_us(outtime) - epoch_us(intime)) / 86400e6 AS patient_days FROM stays GROUP BY careunit
  UNION ALL
  SELECT NULL, NULL WHERE EXISTS (SELECT 1 FROM placed WHERE careunit IS NULL)
)
SELECT u.careunit, count(p.labevent_id) AS results, count(DISTINCT p.subject_id) AS patients,
  count(*) FILTER (WHERE p.abnormal) AS abnormal_results, any_value(u.patient_days) AS patient_days,
  count(p.labevent_id) / any_value(u.patient_days) AS results_per_patient_day
FROM units u LEFT JOIN placed p ON p.careunit IS NOT DISTINCT FROM u.careunit
GROUP BY u.careunit
