-- Row ids in more than one raw row: rows, distinct versions (file columns
-- excluded) and distinct files.
SELECT row_id, count(*) AS rows,
  count(DISTINCT (order_id, order_day, shipping_day, shipping_mode, customer_id, customer_name,
    customer_type, municipality, prefecture, country, area, product_id, category, sub_category,
    product_name, sales, quantity, discount_rate, profit)) AS versions,
  count(DISTINCT file_name) AS files
FROM transaction_data WHERE row_id IS NOT NULL
GROUP BY row_id HAVING count(*) > 1
