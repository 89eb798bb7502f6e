-- Current transaction lines: files applied in order (file-name date, then
-- modification time); a row_id keeps its version from the latest file that
-- holds exactly one distinct row for it; bad row ids are left out.
SELECT
  CAST(row_id AS DECIMAL(38,0)) AS row_id, order_id,
  CASE WHEN regexp_full_match(order_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(order_day, '%Y/%m/%d') AS DATE) END AS order_day,
  CASE WHEN regexp_full_match(shipping_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(shipping_day, '%Y/%m/%d') AS DATE) END AS shipping_day,
  shipping_mode, customer_id, customer_name, customer_type, municipality, prefecture, country,
  area, product_id, category, sub_category, product_name,
  CASE WHEN regexp_full_match(sales, '-?[0-9]+') THEN TRY_CAST(sales AS DECIMAL(38,0)) END AS sales,
  CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS DECIMAL(38,0)) END AS quantity,
  CASE WHEN regexp_full_match(discount_rate, '[0-9][.][0-9]{1,2}') THEN TRY_CAST(discount_rate AS DECIMAL(3,2)) END AS discount_rate,
  CASE WHEN regexp_full_match(profit, '-?[0-9]+') THEN TRY_CAST(profit AS DECIMAL(38,0)) END AS profit
FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY fdate DESC, file_modified_at DESC, file_name DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY rid, fdate, file_modified_at, file_name) AS versions
    FROM (
      SELECT DISTINCT
        TRY_CAST(row_id AS DECIMAL(38,0)) AS rid,
        try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS fdate,
        file_modified_at, file_name,
        row_id, order_id, order_day, shipping_day, shipping_mode, customer_id, customer_name,
        customer_type, municipality, prefecture, country, area, product_id, category,
        sub_category, product_name, sales, quantity, discount_rate, profit
      FROM transaction_data
      WHERE regexp_full_match(row_id, '-?[0-9]+') AND TRY_CAST(row_id AS DECIMAL(38,0)) IS NOT NULL
    ) d
  ) v
  WHERE versions = 1
) r
WHERE rn = 1
