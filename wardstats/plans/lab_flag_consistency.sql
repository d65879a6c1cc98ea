SELECT itemid, count(*) AS checked_rows,
  count(*) FILTER (WHERE valuenum < ref_range_lower OR valuenum > ref_range_upper) AS out_of_range_rows,
  count(*) FILTER (WHERE (lower(coalesce(flag, '')) = 'abnormal')) AS flagged_rows,
  count(*) FILTER (WHERE (valuenum < ref_range_lower OR valuenum > ref_range_upper) AND NOT (lower(coalesce(flag, '')) = 'abnormal')) AS unflagged_out_of_range,
  count(*) FILTER (WHERE (lower(coalesce(flag, '')) = 'abnormal') AND valuenum BETWEEN ref_range_lower AND ref_range_upper) AS flagged_in_range
FROM labevents WHERE valuenum IS NOT NULL AND ref_range_lower IS NOT NULL AND ref_range_upper IS NOT NULL
GROUP BY itemid
