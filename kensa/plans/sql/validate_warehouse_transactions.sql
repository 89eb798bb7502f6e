-- The 26 checks of the warehouse transaction table (as_of 2024-12-30; staging is the
-- typed file of that day).  Agreement checks use inner joins.
, cust AS (SELECT customer_id, customer_name, post_code FROM customer_master),
post AS (SELECT post_code, municipality, prefecture FROM post_code_data),
prod AS (SELECT product_id, category, sub_category, product_name,
  CASE WHEN regexp_full_match(list_price, '-?[0-9]+') THEN TRY_CAST(list_price AS DECIMAL(38,0)) END AS list_price,
  CASE WHEN regexp_full_match(cost_price, '-?[0-9]+') THEN TRY_CAST(cost_price AS DECIMAL(38,0)) END AS cost_price
  FROM product_master),
staged AS (SELECT * FROM typed WHERE file_name LIKE '%\_20241230.csv' ESCAPE '\'),
results AS (
  SELECT 'missing_count:' || col AS check_id, 'missing_count' AS metric, count(*) FILTER (WHERE absent) AS value
  FROM lines, LATERAL (VALUES ('row_id', row_id IS NULL), ('order_id', order_id IS NULL), ('order_day', order_day IS NULL),
    ('shipping_day', shipping_day IS NULL), ('shipping_mode', shipping_mode IS NULL), ('customer_id', customer_id IS NULL)) x(col, absent)
  GROUP BY col
  UNION ALL SELECT 'duplicate_count:row_id', 'duplicate_count',
    (SELECT count(*) FROM (SELECT row_id FROM lines WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1))
  UNION ALL SELECT 'invalid_count:order_id', 'invalid_count', count(*) FILTER (WHERE length(order_id) <> 15) FROM lines
  UNION ALL SELECT 'invalid_count:shipping_mode', 'invalid_count',
    count(*) FILTER (WHERE shipping_mode NOT IN ('通常配送', 'セカンド クラス', 'ファースト クラス', '即日配送')) FROM lines
  UNION ALL SELECT 'invalid_count:customer_type', 'invalid_count',
    count(*) FILTER (WHERE customer_type NOT IN ('消費者', '小規模事業所', '大企業')) FROM lines
  UNION ALL SELECT 'invalid_count:product_id', 'invalid_count',
    count(*) FILTER (WHERE NOT regexp_full_match(product_id, '[\x{3040}-\x{30FF}\x{4E00}-\x{9FAF}]{1,5}-[\x{3040}-\x{30FF}\x{4E00}-\x{9FAF}]{1,5}-[0-9]{8}')) FROM lines
  UNION ALL SELECT 'failed_rows:same_day', 'failed_rows',
    count(*) FILTER (WHERE shipping_mode = '即日配送' AND shipping_day <> order_day) FROM lines
  UNION ALL SELECT 'failed_rows:consumer_name', 'failed_rows',
    count(*) FILTER (WHERE customer_type = '消費者' AND customer_name IS NULL) FROM lines
  UNION ALL SELECT 'orphan_count:customer_id', 'orphan_count',
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust WHERE customer_id IS NOT NULL)) FROM lines
  UNION ALL SELECT 'orphan_count:area', 'orphan_count',
    count(*) FILTER (WHERE area IS NOT NULL AND area NOT IN (SELECT area FROM area_managers WHERE area IS NOT NULL)) FROM lines
  UNION ALL SELECT 'orphan_count:product_id', 'orphan_count',
    count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prod WHERE product_id IS NOT NULL)) FROM lines
  UNION ALL SELECT 'surplus_rows:order_product', 'surplus_rows',
    count(*) - count(DISTINCT order_id || product_id) FROM lines
  UNION ALL SELECT 'reconcile:stg_rows', 'reconcile',
    (SELECT count(*) FROM lines WHERE order_day >= DATE '2024-12-30') - (SELECT count(*) FROM staged WHERE order_day >= DATE '2024-12-30')
  UNION ALL SELECT 'mismatch_count:customer_name', 'mismatch_count', count(*) FILTER (WHERE l.customer_name <> c.customer_name)
    FROM lines l JOIN cust c ON l.customer_id = c.customer_id
  UNION ALL SELECT 'mismatch_count:municipality', 'mismatch_count', count(*) FILTER (WHERE l.municipality <> p.municipality)
    FROM lines l JOIN cust c ON l.customer_id = c.customer_id JOIN post p ON c.post_code = p.post_code
  UNION ALL SELECT 'mismatch_count:prefecture', 'mismatch_count', count(*) FILTER (WHERE l.prefecture <> p.prefecture)
    FROM lines l JOIN cust c ON l.customer_id = c.customer_id JOIN post p ON c.post_code = p.post_code
  UNION ALL SELECT 'mismatch_count:category', 'mismatch_count', count(*) FILTER (WHERE l.category <> d.category)
    FROM lines l JOIN prod d ON l.product_id = d.product_id
  UNION ALL SELECT 'mismatch_count:sub_category', 'mismatch_count', count(*) FILTER (WHERE l.sub_category <> d.sub_category)
    FROM lines l JOIN prod d ON l.product_id = d.product_id
  UNION ALL SELECT 'mismatch_count:product_name', 'mismatch_count', count(*) FILTER (WHERE l.product_name <> d.product_name)
    FROM lines l JOIN prod d ON l.product_id = d.product_id
  UNION ALL SELECT 'failed_rows:sales_above_list', 'failed_rows', count(*) FILTER (WHERE l.sales > d.list_price)
    FROM lines l JOIN prod d ON l.product_id = d.product_id
  UNION ALL SELECT 'failed_rows:profit_formula', 'failed_rows', count(*) FILTER (WHERE l.profit <> l.sales - d.cost_price)
    FROM lines l JOIN prod d ON l.product_id = d.product_id
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
