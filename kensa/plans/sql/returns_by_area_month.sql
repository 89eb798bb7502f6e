-- Returned orders and return rate per area and order month.
, o AS (
  SELECT area, strftime(order_day, '%Y') || '年' || CAST(month(order_day) AS VARCHAR) || '月' AS year_month,
    order_id, sum(sales) AS sales
  FROM lines WHERE order_day IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
)
SELECT area, year_month, count(*) AS orders,
  count(*) FILTER (WHERE r.order_id IS NOT NULL) AS returned_orders,
  count(*) FILTER (WHERE r.order_id IS NOT NULL) / count(*) AS return_rate,
  coalesce(sum(sales) FILTER (WHERE r.order_id IS NOT NULL), 0) AS returned_sales
FROM o LEFT JOIN (SELECT order_id FROM returns WHERE return_flag IN ('○', '1')) r USING (order_id)
GROUP BY area, year_month
