-- Duplicate keys of the current returns and weather tables (zero after correct loads).
SELECT check_id, 'duplicate_count' AS metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'duplicate_count:return.order_id' AS check_id,
    (SELECT count(*) FROM (SELECT order_id FROM returns GROUP BY order_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'duplicate_count:precipitation.key',
    (SELECT count(*) FROM (SELECT 1 FROM precipitation GROUP BY observatory_no, year_now, month_now, day_now, hour_now, minute_now HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_count:temperature.key',
    (SELECT count(*) FROM (SELECT 1 FROM temperature GROUP BY observatory_no, year_now, month_now, day_now, hour_now, minute_now HAVING count(*) > 1))
)
