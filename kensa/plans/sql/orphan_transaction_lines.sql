-- Current lines with a reference unknown to its master.
, flags AS (
  SELECT row_id,
    customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) AS missing_customer,
    product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL) AS missing_product,
    area IS NOT NULL AND area NOT IN (SELECT area FROM area_managers WHERE area IS NOT NULL) AS missing_area
  FROM lines
)
SELECT * FROM flags WHERE missing_customer OR missing_product OR missing_area
