WITH x AS (
  SELECT 'detail' AS level, d.category, d.fluid, count(*) AS n, count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS ab, count(*) FILTER (WHERE l.valuenum IS NULL) AS miss FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid GROUP BY d.category, d.fluid
  UNION ALL SELECT 'category', d.category, NULL, count(*) AS n, count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS ab, count(*) FILTER (WHERE l.valuenum IS NULL) AS miss FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid GROUP BY d.category
  UNION ALL SELECT 'total', NULL, NULL, count(*) AS n, count(*) FILTER (WHERE (lower(coalesce(l.flag, '')) = 'abnormal')) AS ab, count(*) FILTER (WHERE l.valuenum IS NULL) AS miss FROM labevents l LEFT JOIN d_labitems d ON l.itemid = d.itemid
)
SELECT level, category, fluid, n AS lab_events, ab AS abnormal_count, miss AS missing_numeric_value_count,
  (CASE WHEN (n) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(ab AS DOUBLE) / CAST(n AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS abnormal_rate_pct FROM x
