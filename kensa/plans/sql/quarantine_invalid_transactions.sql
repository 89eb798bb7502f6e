-- Raw transaction rows breaking a feed rule, with the failed columns in feed order.
WITH k AS (
  SELECT t.*,
    customer_id IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) AS c_known,
    area IN (SELECT area FROM area_managers WHERE area IS NOT NULL) AS a_known,
    product_id IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL) AS d_known
  FROM transaction_data t
), f AS (
  SELECT file_name, row_id, [
    CASE WHEN row_id IS NULL OR NOT coalesce(regexp_full_match(row_id, '[-+]?[0-9]+') AND length(row_id) <= 38, false) THEN 'row_id' END,
    CASE WHEN order_id IS NULL OR NOT coalesce(length(order_id) <= 20, false) THEN 'order_id' END,
    CASE WHEN order_day IS NULL OR NOT coalesce(regexp_full_match(order_day, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
      AND try_strptime(regexp_replace(order_day, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL, false) THEN 'order_day' END,
    CASE WHEN shipping_day IS NULL OR NOT coalesce(regexp_full_match(shipping_day, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
      AND try_strptime(regexp_replace(shipping_day, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL, false) THEN 'shipping_day' END,
    CASE WHEN shipping_mode IS NULL OR NOT coalesce(length(shipping_mode) <= 50
      AND shipping_mode IN ('通常配送', 'セカンド クラス', 'ファースト クラス', '即日配送'), false) THEN 'shipping_mode' END,
    CASE WHEN customer_id IS NULL OR NOT coalesce(length(customer_id) <= 20 AND c_known, false) THEN 'customer_id' END,
    CASE WHEN country IS NULL OR NOT coalesce(length(country) <= 50, false) THEN 'country' END,
    CASE WHEN area IS NULL OR NOT coalesce(length(area) <= 50 AND a_known, false) THEN 'area' END,
    CASE WHEN product_id IS NULL OR NOT coalesce(length(product_id) <= 50 AND d_known, false) THEN 'product_id' END,
    CASE WHEN sales IS NULL OR NOT coalesce(regexp_full_match(sales, '[-+]?[0-9]+') AND length(sales) <= 38, false) THEN 'sales' END,
    CASE WHEN quantity IS NULL OR NOT coalesce(regexp_full_match(quantity, '[-+]?[0-9]+') AND length(quantity) <= 38, false) THEN 'quantity' END,
    CASE WHEN discount_rate IS NULL OR NOT coalesce(regexp_full_match(discount_rate, '[0-9][.][0-9]{1,2}'), false) THEN 'discount_rate' END,
    CASE WHEN profit IS NULL OR NOT coalesce(regexp_full_match(profit, '[-+]?[0-9]+') AND length(profit) <= 38, false) THEN 'profit' END
  ] AS flags FROM k
)
SELECT file_name, row_id, list_filter(flags, lambda x: x IS NOT NULL) AS failed
FROM f WHERE len(list_filter(flags, lambda x: x IS NOT NULL)) > 0
