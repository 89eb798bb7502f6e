-- The 36 checks of the raw transaction feed, all on the rows of the left joins to
-- customer, its post code and product.
WITH joined AS (
  SELECT t.*, c.customer_id AS c_id, c.customer_name AS c_name, p.municipality AS p_muni,
    p.prefecture AS p_pref, d.category AS d_cat, d.sub_category AS d_sub, d.product_name AS d_name,
    d.list_price AS d_list, d.cost_price AS d_cost
  FROM transaction_data t
  LEFT JOIN customer_master c ON t.customer_id = c.customer_id
  LEFT JOIN post_code_data p ON c.post_code = p.post_code
  LEFT JOIN product_master d ON t.product_id = d.product_id
),
known AS (
  SELECT joined.*,
    customer_id IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) AS c_known,
    area IN (SELECT area FROM area_managers WHERE area IS NOT NULL) AS a_known,
    product_id IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL) AS d_known
  FROM joined
),
cells AS (
  SELECT k.*, x.col, x.val, x.ok, x.req FROM known k, LATERAL (VALUES
    ('row_id', row_id, regexp_full_match(row_id, '[-+]?[0-9]+') AND length(row_id) <= 38, true),
    ('order_id', order_id, length(order_id) <= 20, true),
    ('order_day', order_day, regexp_full_match(order_day, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
       AND try_strptime(regexp_replace(order_day, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL, true),
    ('shipping_day', shipping_day, regexp_full_match(shipping_day, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
       AND try_strptime(regexp_replace(shipping_day, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL, true),
    ('shipping_mode', shipping_mode, length(shipping_mode) <= 50 AND shipping_mode IN ('通常配送', 'セカンド クラス', 'ファースト クラス', '即日配送'), true),
    ('customer_id', customer_id, length(customer_id) <= 20 AND c_known, true),
    ('country', country, length(country) <= 50, true),
    ('area', area, length(area) <= 50 AND a_known, true),
    ('product_id', product_id, length(product_id) <= 50 AND d_known, true),
    ('sales', sales, regexp_full_match(sales, '[-+]?[0-9]+') AND length(sales) <= 38, true),
    ('quantity', quantity, regexp_full_match(quantity, '[-+]?[0-9]+') AND length(quantity) <= 38, true),
    ('discount_rate', discount_rate, regexp_full_match(discount_rate, '[0-9][.][0-9]{1,2}'), true),
    ('profit', profit, regexp_full_match(profit, '[-+]?[0-9]+') AND length(profit) <= 38, true)
  ) x(col, val, ok, req)
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sales, '[-+]?[0-9]+') AND length(sales) <= 38 THEN TRY_CAST(sales AS DECIMAL(38,0)) END AS s,
    CASE WHEN regexp_full_match(profit, '[-+]?[0-9]+') AND length(profit) <= 38 THEN TRY_CAST(profit AS DECIMAL(38,0)) END AS pr,
    CASE WHEN regexp_full_match(d_list, '[-+]?[0-9]+') AND length(d_list) <= 38 THEN TRY_CAST(d_list AS DECIMAL(38,0)) END AS lp,
    CASE WHEN regexp_full_match(d_cost, '[-+]?[0-9]+') AND length(d_cost) <= 38 THEN TRY_CAST(d_cost AS DECIMAL(38,0)) END AS cp
  FROM joined
),
results AS (
  SELECT 'duplicate_count:row_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT row_id FROM joined WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'duplicate_count:order_product', 'duplicate_count',
    (SELECT count(*) FROM (SELECT order_id || product_id AS k FROM joined WHERE order_id || product_id IS NOT NULL GROUP BY k HAVING count(*) > 1))
  UNION ALL SELECT 'missing_count:' || col, 'missing_count', count(*) FILTER (WHERE val IS NULL) FROM cells GROUP BY col
  UNION ALL SELECT 'invalid_count:' || col, 'invalid_count', count(*) FILTER (WHERE val IS NOT NULL AND NOT coalesce(ok, false)) FROM cells GROUP BY col
  UNION ALL SELECT 'mismatch_count:customer_name', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(customer_name = c_name, false)) FROM joined
  UNION ALL SELECT 'mismatch_count:municipality', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(municipality = p_muni, false)) FROM joined
  UNION ALL SELECT 'mismatch_count:prefecture', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(prefecture = p_pref, false)) FROM joined
  UNION ALL SELECT 'mismatch_count:category', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(category = d_cat, false)) FROM joined
  UNION ALL SELECT 'mismatch_count:sub_category', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(sub_category = d_sub, false)) FROM joined
  UNION ALL SELECT 'mismatch_count:product_name', 'mismatch_count', count(*) FILTER (WHERE NOT coalesce(product_name = d_name, false)) FROM joined
  UNION ALL SELECT 'failed_rows:sales_above_list', 'failed_rows', count(*) FILTER (WHERE coalesce(s > lp, false)) FROM typed
  UNION ALL SELECT 'failed_rows:profit_formula', 'failed_rows', count(*) FILTER (WHERE NOT coalesce(pr = s - cp, false)) FROM typed
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
