-- The six checks of the area-manager feed.
SELECT check_id, metric, value,
  CASE WHEN (check_id = 'row_count' AND value >= 10) OR (check_id <> 'row_count' AND value = 0) THEN 'pass' ELSE 'fail' END AS outcome
FROM (
  SELECT 'row_count' AS check_id, 'row_count' AS metric, count(*) AS value FROM area_managers
  UNION ALL SELECT 'duplicate_count:area', 'duplicate_count',
    (SELECT count(*) FROM (SELECT area FROM area_managers WHERE area IS NOT NULL GROUP BY area HAVING count(*) > 1))
  UNION ALL SELECT 'missing_count:area', 'missing_count', count(*) FILTER (WHERE area IS NULL) FROM area_managers
  UNION ALL SELECT 'missing_count:area_manager', 'missing_count', count(*) FILTER (WHERE area_manager IS NULL) FROM area_managers
  UNION ALL SELECT 'invalid_count:area', 'invalid_count', count(*) FILTER (WHERE length(area) > 50) FROM area_managers
  UNION ALL SELECT 'invalid_count:area_manager', 'invalid_count', count(*) FILTER (WHERE length(area_manager) > 50) FROM area_managers
)
