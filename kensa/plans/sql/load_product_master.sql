-- Product master replaced by the feed, prices and sale dates typed.
SELECT product_id, maker_id, category, sub_category, product_name,
  CASE WHEN regexp_full_match(cost_price, '-?[0-9]+') THEN TRY_CAST(cost_price AS DECIMAL(38,0)) END AS cost_price,
  CASE WHEN regexp_full_match(list_price, '-?[0-9]+') THEN TRY_CAST(list_price AS DECIMAL(38,0)) END AS list_price,
  CASE WHEN regexp_full_match(sale_start, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(sale_start, '%Y/%m/%d') AS DATE) END AS sale_start,
  CASE WHEN regexp_full_match(sale_end, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(sale_end, '%Y/%m/%d') AS DATE) END AS sale_end
FROM product_master
