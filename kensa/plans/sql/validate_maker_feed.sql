-- The five checks of the maker feed.
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'duplicate_count:maker_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT maker_id FROM maker_master WHERE maker_id IS NOT NULL GROUP BY maker_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:maker_id', 'missing_count', count(*) FILTER (WHERE maker_id IS NULL) FROM maker_master
  UNION ALL SELECT 'missing_count:maker_name', 'missing_count', count(*) FILTER (WHERE maker_name IS NULL) FROM maker_master
  UNION ALL SELECT 'invalid_count:maker_id', 'invalid_count', count(*) FILTER (WHERE length(maker_id) > 50) FROM maker_master
  UNION ALL SELECT 'invalid_count:maker_name', 'invalid_count', count(*) FILTER (WHERE length(maker_name) > 50) FROM maker_master
)
