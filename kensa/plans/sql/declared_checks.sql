-- Six declared checks over raw feeds: formats, missing names of consumers, and returns of
-- orders that no transaction line names.
WITH counts AS (
  SELECT 'invalid_count:budget_master.year_month' AS check_id, count(*) FILTER (WHERE year_month IS NOT NULL
    AND NOT (regexp_full_match(year_month, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
      AND try_strptime(regexp_replace(year_month, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL)) AS n FROM budget_master
  UNION ALL SELECT 'invalid_count:budget_master.budget',
    count(*) FILTER (WHERE NOT regexp_full_match(budget, '[-+]?[0-9]+([.][0-9]+)?')) FROM budget_master
  UNION ALL SELECT 'invalid_count:product_master.list_price',
    count(*) FILTER (WHERE NOT regexp_full_match(list_price, '[-+]?[0-9]+([.][0-9]+)?')) FROM product_master
  UNION ALL SELECT 'invalid_count:temperature_obs.max_temperature_the_day',
    count(*) FILTER (WHERE NOT regexp_full_match(max_temperature_the_day, '[-+]?[0-9]+([.][0-9]+)?')) FROM temperature_obs
  UNION ALL SELECT 'missing_count:transaction_data.customer_name',
    count(*) FILTER (WHERE customer_name IS NULL AND customer_type = '消費者') FROM transaction_data
  UNION ALL SELECT 'query:unknown_return_orders',
    count(DISTINCT order_id) FILTER (WHERE order_id NOT IN
      (SELECT order_id FROM transaction_data WHERE order_id IS NOT NULL)) FROM return_marks
)
SELECT check_id, CAST(n AS DOUBLE) AS value, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM counts
