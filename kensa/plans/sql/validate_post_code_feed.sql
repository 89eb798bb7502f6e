-- The fifteen checks of the post-code feed.
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
  SELECT 'duplicate_count:post_code' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT post_code FROM post_code_data WHERE post_code IS NOT NULL GROUP BY post_code HAVING count(*) > 1)) AS value
  UNION ALL
  SELECT 'missing_count:' || c, 'missing_count', count(*) FILTER (WHERE v IS NULL)
  FROM post_code_data, LATERAL (VALUES ('post_code', post_code, 7), ('prefecture', prefecture, 10),
    ('municipality', municipality, 20), ('town', town, 50), ('prefecture_roman', prefecture_roman, 20),
    ('municipality_roman', municipality_roman, 50), ('town_roman', town_roman, 100)) x(c, v, n)
  GROUP BY c
  UNION ALL
  SELECT 'invalid_count:' || c, 'invalid_count', count(*) FILTER (WHERE length(v) > n)
  FROM post_code_data, LATERAL (VALUES ('post_code', post_code, 7), ('prefecture', prefecture, 10),
    ('municipality', municipality, 20), ('town', town, 50), ('prefecture_roman', prefecture_roman, 20),
    ('municipality_roman', municipality_roman, 50), ('town_roman', town_roman, 100)) x(c, v, n)
  GROUP BY c
)
