-- Lines whose profit is not sales minus a cost price of their product.
, costs AS (
  SELECT DISTINCT product_id,
    CASE WHEN regexp_full_match(cost_price, '-?[0-9]+') THEN TRY_CAST(cost_price AS DECIMAL(38,0)) END AS cost_price
  FROM product_master
)
SELECT l.row_id, l.profit, l.sales, c.cost_price, l.sales - c.cost_price AS expected_profit
FROM lines l JOIN costs c ON l.product_id = c.product_id
WHERE l.profit IS NOT NULL AND l.sales IS NOT NULL AND c.cost_price IS NOT NULL
  AND l.profit <> l.sales - c.cost_price
