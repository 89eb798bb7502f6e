-- Total variation distance of discount rates from the bin weights 0.55, 0.25, 0.15, 0.05 (edges 0, 0.1, 0.2, 0.5; overflow 0).
, bins AS (
  SELECT CASE WHEN discount_rate <= 0.00 THEN 0 WHEN discount_rate <= 0.10 THEN 1
              WHEN discount_rate <= 0.20 THEN 2 WHEN discount_rate <= 0.50 THEN 3 ELSE 4 END AS b
  FROM lines WHERE discount_rate IS NOT NULL
), ref(b, w) AS (VALUES (0, 0.55), (1, 0.25), (2, 0.15), (3, 0.05), (4, 0.0)),
shares AS (SELECT b, count(*) / (SELECT count(*) FROM bins) AS share FROM bins GROUP BY b),
d AS (SELECT CASE WHEN (SELECT count(*) FROM bins) > 0 THEN sum(abs(coalesce(s.share, 0) - r.w)) / 2 END AS value
      FROM ref r LEFT JOIN shares s ON r.b = s.b)
SELECT 'distribution:discount_rate' AS check_id, value,
  CASE WHEN value <= 0.1 THEN 'pass' ELSE 'fail' END AS outcome FROM d
