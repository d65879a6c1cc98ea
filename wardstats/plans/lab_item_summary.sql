SELECT itemid, label, fluid, category, lab_event_count, distinct_admissions, distinct_patients,
  abnormal_count, missing_numeric_value_count FROM (
SELECT l.itemid, d.label, d.fluid, d.category, count(*) AS lab_event_count,
  count(DISTINCT l.hadm_id) AS distinct_admissions, count(DISTINCT l.subject_id) AS distinct_patients,
  count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS abnormal_count,
  count(*) FILTER (WHERE l.valuenum IS NULL) AS missing_numeric_value_count,
  min(l.charttime) AS first_charttime, max(l.charttime) AS last_charttime
FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
GROUP BY l.itemid, d.label, d.fluid, d.category
) x
