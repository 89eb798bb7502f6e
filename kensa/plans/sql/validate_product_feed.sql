-- The 21 checks of the product feed.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(sale_start, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
      THEN try_strptime(regexp_replace(sale_start, '[-.]', '/', 'g'), '%Y/%m/%d') END AS s,
    CASE WHEN regexp_full_match(sale_end, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
      THEN try_strptime(regexp_replace(sale_end, '[-.]', '/', 'g'), '%Y/%m/%d') END AS e,
    CASE WHEN regexp_full_match(cost_price, '[-+]?[0-9]+') AND length(cost_price) <= 38 THEN TRY_CAST(cost_price AS DECIMAL(38,0)) END AS c,
    CASE WHEN regexp_full_match(list_price, '[-+]?[0-9]+') AND length(list_price) <= 38 THEN TRY_CAST(list_price AS DECIMAL(38,0)) END AS l,
    maker_id IN (SELECT maker_id FROM maker_master WHERE maker_id IS NOT NULL) AS m_known
  FROM product_master
), cells AS (
  SELECT x.col, x.val, x.ok FROM p, LATERAL (VALUES
    ('product_id', product_id, length(product_id) <= 50),
    ('maker_id', maker_id, length(maker_id) <= 50 AND m_known),
    ('category', category, length(category) <= 50),
    ('sub_category', sub_category, length(sub_category) <= 50),
    ('product_name', product_name, length(product_name) <= 50),
    ('cost_price', cost_price, regexp_full_match(cost_price, '[-+]?[0-9]+') AND length(cost_price) <= 38),
    ('list_price', list_price, regexp_full_match(list_price, '[-+]?[0-9]+') AND length(list_price) <= 38),
    ('sale_start', sale_start, s IS NOT NULL),
    ('sale_end', sale_end, e IS NOT NULL)
  ) x(col, val, ok)
), results AS (
  SELECT 'duplicate_count:product_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT product_id FROM product_master WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:' || col, 'missing_count', count(*) FILTER (WHERE val IS NULL) FROM cells GROUP BY col
  UNION ALL SELECT 'invalid_count:' || col, 'invalid_count', count(*) FILTER (WHERE val IS NOT NULL AND NOT coalesce(ok, false)) FROM cells GROUP BY col
  UNION ALL SELECT 'failed_rows:start_after_end', 'failed_rows', count(*) FILTER (WHERE s > e) FROM p
  UNION ALL SELECT 'failed_rows:list_above_cost', 'failed_rows', count(*) FILTER (WHERE l > c) FROM p
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
