-- The ten checks of the budget feed.
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'duplicate_count:key' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT 1 FROM budget_master WHERE product_category IS NOT NULL AND area IS NOT NULL AND year_month IS NOT NULL
                           GROUP BY product_category, area, year_month HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:product_category', 'missing_count', count(*) FILTER (WHERE product_category IS NULL) FROM budget_master
  UNION ALL SELECT 'missing_count:area', 'missing_count', count(*) FILTER (WHERE area IS NULL) FROM budget_master
  UNION ALL SELECT 'missing_count:year_month', 'missing_count', count(*) FILTER (WHERE year_month IS NULL) FROM budget_master
  UNION ALL SELECT 'missing_count:budget', 'missing_count', count(*) FILTER (WHERE budget IS NULL) FROM budget_master
  UNION ALL SELECT 'invalid_count:product_category', 'invalid_count', count(*) FILTER (WHERE length(product_category) > 50) FROM budget_master
  UNION ALL SELECT 'invalid_count:area', 'invalid_count',
    count(*) FILTER (WHERE area IS NOT NULL AND (length(area) > 50 OR area NOT IN (SELECT area FROM area_managers WHERE area IS NOT NULL))) FROM budget_master
  UNION ALL SELECT 'invalid_count:budget', 'invalid_count',
    count(*) FILTER (WHERE budget IS NOT NULL AND NOT (regexp_full_match(budget, '[-+]?[0-9]+') AND length(budget) <= 38)) FROM budget_master
  UNION ALL SELECT 'invalid_count:year_month:length', 'invalid_count', count(*) FILTER (WHERE length(year_month) > 10) FROM budget_master
  UNION ALL SELECT 'invalid_count:year_month:format', 'invalid_count',
    count(*) FILTER (WHERE year_month IS NOT NULL AND NOT regexp_full_match(year_month, '[0-9]{4}年[0-9]{1,2}月')) FROM budget_master
)
