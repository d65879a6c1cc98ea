WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(admittime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(admittime AS TIMESTAMP) END AS a_,
    CASE WHEN regexp_full_match(dischtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(dischtime AS TIMESTAMP) END AS d_,
    CASE WHEN regexp_full_match(deathtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(deathtime AS TIMESTAMP) END AS x_,
    coalesce(hospital_expire_flag = 1, false) AS f, coalesce(discharge_location = 'DIED', false) AS l
  FROM (SELECT DISTINCT * FROM admissions)
), found AS (
  SELECT hadm_id, 'no_deathtime' AS conflict, count(*) AS records FROM parsed WHERE f AND x_ IS NULL GROUP BY hadm_id
  UNION ALL SELECT hadm_id, 'not_flagged', count(*) FROM parsed WHERE NOT f AND x_ IS NOT NULL GROUP BY hadm_id
  UNION ALL SELECT hadm_id, 'location', count(*) FROM parsed WHERE f <> l GROUP BY hadm_id
  UNION ALL SELECT hadm_id, 'outside_stay', count(*) FROM parsed WHERE x_ < a_ OR x_ > d_ GROUP BY hadm_id
  UNION ALL SELECT hadm_id, 'dod', count(*) FROM parsed s WHERE EXISTS (
    SELECT 1 FROM patients p WHERE p.subject_id = s.subject_id AND p.dod <> CAST(s.x_ AS DATE)) GROUP BY hadm_id
  UNION ALL SELECT s.hadm_id, 'later_admission', count(DISTINCT o.hadm_id) FROM parsed s
    JOIN parsed o ON o.subject_id = s.subject_id AND o.hadm_id <> s.hadm_id AND o.a_ > s.x_ GROUP BY s.hadm_id
  UNION ALL SELECT s.hadm_id, 'later_lab', count(DISTINCT o.labevent_id) FROM parsed s
    JOIN labevents o ON o.subject_id = s.subject_id AND o.charttime > s.x_ GROUP BY s.hadm_id
)
SELECT * FROM found WHERE records > 0
