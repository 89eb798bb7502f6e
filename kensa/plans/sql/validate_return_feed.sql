-- The five checks of the return feed.
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'duplicate_count:order_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT order_id FROM return_marks WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:order_id', 'missing_count', count(*) FILTER (WHERE order_id IS NULL) FROM return_marks
  UNION ALL SELECT 'missing_count:return_flag', 'missing_count', count(*) FILTER (WHERE return_flag IS NULL) FROM return_marks
  UNION ALL SELECT 'invalid_count:order_id', 'invalid_count', count(*) FILTER (WHERE length(order_id) > 20) FROM return_marks
  UNION ALL SELECT 'invalid_count:return_flag', 'invalid_count',
    count(*) FILTER (WHERE return_flag IS NOT NULL AND NOT (length(return_flag) <= 1 AND return_flag IN ('○', '1'))) FROM return_marks
)
