WITH r AS (SELECT DISTINCT ON (labevent_id) labevent_id, itemid, ((epoch_us(storetime) - epoch_us(charttime)) / 1000000.0) / 60 AS m FROM labevents WHERE storetime IS NOT NULL)
SELECT itemid, count(*) AS n_results, quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes,
  (CASE WHEN (count(*)) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST(CAST(count(*) FILTER (WHERE m > 1440) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS DOUBLE)) AS DOUBLE) END) AS late_pct
FROM r GROUP BY itemid
