WITH l AS (
  SELECT DISTINCT ON (labevent_id) labevent_id, hadm_id, itemid, charttime, valuenum
  FROM labevents WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL
)
SELECT hadm_id, itemid, count(*) AS n_values,
  min(charttime) AS first_charttime, arg_min(valuenum, (charttime, labevent_id)) AS first_value,
  max(charttime) AS last_charttime, arg_max(valuenum, (charttime, labevent_id)) AS last_value,
  min(valuenum) AS min_value, max(valuenum) AS max_value,
  arg_max(valuenum, (charttime, labevent_id)) - arg_min(valuenum, (charttime, labevent_id)) AS change
FROM l GROUP BY hadm_id, itemid
