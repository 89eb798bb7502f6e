-- The raw transaction feed typed, every row kept.
SELECT * FROM (
  SELECT
    CASE WHEN regexp_full_match(row_id, '-?[0-9]+') THEN TRY_CAST(row_id AS DECIMAL(38,0)) END AS row_id, order_id,
    CASE WHEN regexp_full_match(order_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(order_day, '%Y/%m/%d') AS DATE) END AS order_day,
    CASE WHEN regexp_full_match(shipping_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(shipping_day, '%Y/%m/%d') AS DATE) END AS shipping_day,
    shipping_mode, customer_id, customer_name, customer_type, municipality, prefecture, country,
    area, product_id, category, sub_category, product_name,
    CASE WHEN regexp_full_match(sales, '-?[0-9]+') THEN TRY_CAST(sales AS DECIMAL(38,0)) END AS sales,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS DECIMAL(38,0)) END AS quantity,
    CASE WHEN regexp_full_match(discount_rate, '[0-9][.][0-9]{1,2}') THEN TRY_CAST(discount_rate AS DECIMAL(3,2)) END AS discount_rate,
    CASE WHEN regexp_full_match(profit, '-?[0-9]+') THEN TRY_CAST(profit AS DECIMAL(38,0)) END AS profit,
    file_name, file_modified_at
  FROM transaction_data) t
