SELECT CAST(sum(lab_event_count) AS BIGINT) AS lab_events, CAST(sum(abnormal_count) AS BIGINT) AS abnormal_lab_count,
  CAST(sum(missing_numeric_value_count) AS BIGINT) AS missing_numeric_value_count,
  (CASE WHEN (sum(lab_event_count)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(sum(missing_numeric_value_count) AS DOUBLE) / CAST(sum(lab_event_count) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS missing_numeric_value_rate_pct
FROM (SELECT *, (CASE WHEN (lab_event_count) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(abnormal_count AS DOUBLE) / CAST(lab_event_count AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS abnormal_rate_pct,
  (CASE WHEN (lab_event_count) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(missing_numeric_value_count AS DOUBLE) / CAST(lab_event_count AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS missing_numeric_value_rate_pct
FROM (
SELECT l.itemid, d.label, d.fluid, d.category, count(*) AS lab_event_count,
  count(DISTINCT l.hadm_id) AS distinct_admissions, count(DISTINCT l.subject_id) AS distinct_patients,
  count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS abnormal_count,
  count(*) FILTER (WHERE l.valuenum IS NULL) AS missing_numeric_value_count,
  min(l.charttime) AS first_charttime, max(l.charttime) AS last_charttime
FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
GROUP BY l.itemid, d.label, d.fluid, d.category
) x
) l
