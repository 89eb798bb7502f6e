-- Twenty customers with the highest total sales.
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS rank, *
FROM (
  SELECT customer_id, sum(sales) AS total_sales, count(DISTINCT order_id) AS orders
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(sales) IS NOT NULL
) t
ORDER BY total_sales DESC, customer_id LIMIT 20
