-- Lines whose sales exceed a list price of their product.
, prices AS (
  SELECT DISTINCT product_id,
    CASE WHEN regexp_full_match(list_price, '-?[0-9]+') THEN TRY_CAST(list_price AS DECIMAL(38,0)) END AS list_price
  FROM product_master
)
SELECT l.row_id, l.product_id, l.sales, p.list_price
FROM lines l JOIN prices p ON l.product_id = p.product_id
WHERE l.sales IS NOT NULL AND p.list_price IS NOT NULL AND l.sales > p.list_price
