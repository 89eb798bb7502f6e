-- Pairs of products that an order holds together, with their lift over chance.
, held AS (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
singles AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.n AS orders_a, b.n AS orders_b,
  CAST(pair_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
