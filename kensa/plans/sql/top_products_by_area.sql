-- Five products with the largest quantity per area.
SELECT area, rank, product_id, quantity FROM (
  SELECT area, product_id, quantity,
    CAST(row_number() OVER (PARTITION BY area ORDER BY quantity DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT area, product_id, sum(quantity) AS quantity FROM lines
        WHERE area IS NOT NULL AND product_id IS NOT NULL GROUP BY area, product_id
        HAVING sum(quantity) IS NOT NULL) t
) r WHERE rank <= 5
