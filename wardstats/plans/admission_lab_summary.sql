SELECT a.subject_id, a.hadm_id, count(l.itemid) AS lab_event_count,
  count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS abnormal_lab_count,
  count(*) FILTER (WHERE l.valuenum IS NULL) AS missing_numeric_lab_value_count,
  min(l.charttime) AS first_lab_charttime, max(l.charttime) AS last_lab_charttime
FROM admissions a LEFT JOIN labevents l ON a.hadm_id = l.hadm_id
GROUP BY a.subject_id, a.hadm_id
