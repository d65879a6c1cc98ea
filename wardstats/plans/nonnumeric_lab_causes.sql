WITH c AS (
  SELECT itemid, valuenum, CASE WHEN regexp_full_match(v, '_*') THEN 'absent'
    WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN 'number'
    WHEN regexp_full_match(v, '[<>]=? *[+-]?[0-9]+([.][0-9]+)?') THEN 'limit' ELSE 'words' END AS cause
  FROM (SELECT itemid, valuenum, trim(coalesce(value, ''), ' ') AS v FROM labevents)
)
SELECT itemid, cause, count(*) AS results,
  CAST(printf('%.2f', CAST(count(*) AS DOUBLE) / any_value(n) * 100) AS DOUBLE) AS rate_pct
FROM c JOIN (SELECT itemid, count(*) AS n FROM labevents GROUP BY itemid) USING (itemid)
WHERE valuenum IS NULL GROUP BY itemid, cause
