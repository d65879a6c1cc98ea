SELECT subject_id, hadm_id, admittime AS admittime_text, dischtime AS dischtime_text,
  CASE WHEN admittime IS NULL OR dischtime IS NULL THEN 'missing'
       WHEN a_ IS NULL OR d_ IS NULL THEN 'unparseable'
       WHEN d_ < a_ THEN 'negative_los' END AS issue
FROM (SELECT *, (CASE WHEN regexp_full_match(CAST(admittime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(admittime AS VARCHAR) AS TIMESTAMP) END) AS a_, (CASE WHEN regexp_full_match(CAST(dischtime AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN TRY_CAST(CAST(dischtime AS VARCHAR) AS TIMESTAMP) END) AS d_ FROM admissions) x
WHERE admittime IS NULL OR dischtime IS NULL OR a_ IS NULL OR d_ IS NULL OR d_ < a_
