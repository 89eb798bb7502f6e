-- Key checks of staging after the files dated 2024-12-30 (typed keys, repeats kept).
WITH tx AS (
  SELECT CASE WHEN regexp_full_match(row_id, '-?[0-9]+') THEN TRY_CAST(row_id AS DECIMAL(38,0)) END AS row_id, order_id, product_id
  FROM transaction_data WHERE regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1) = '20241230'
), rt AS (
  SELECT order_id FROM return_marks WHERE regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1) = '20241230'
), pr AS (
  SELECT CASE WHEN regexp_full_match(observatory_no, '-?[0-9]+') THEN TRY_CAST(observatory_no AS BIGINT) END AS o,
    CASE WHEN regexp_full_match(year_now, '-?[0-9]+') THEN TRY_CAST(year_now AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(month_now, '-?[0-9]+') THEN TRY_CAST(month_now AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(day_now, '-?[0-9]+') THEN TRY_CAST(day_now AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(hour_now, '-?[0-9]+') THEN TRY_CAST(hour_now AS INTEGER) END AS h,
    CASE WHEN regexp_full_match(minute_now, '-?[0-9]+') THEN TRY_CAST(minute_now AS INTEGER) END AS mi
  FROM precipitation_obs WHERE regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1) = '20241230'
), te AS (
  SELECT CASE WHEN regexp_full_match(observatory_no, '-?[0-9]+') THEN TRY_CAST(observatory_no AS BIGINT) END AS o,
    CASE WHEN regexp_full_match(year_now, '-?[0-9]+') THEN TRY_CAST(year_now AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(month_now, '-?[0-9]+') THEN TRY_CAST(month_now AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(day_now, '-?[0-9]+') THEN TRY_CAST(day_now AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(hour_now, '-?[0-9]+') THEN TRY_CAST(hour_now AS INTEGER) END AS h,
    CASE WHEN regexp_full_match(minute_now, '-?[0-9]+') THEN TRY_CAST(minute_now AS INTEGER) END AS mi
  FROM temperature_obs WHERE regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1) = '20241230'
), results AS (
  SELECT 'duplicate_count:transaction.row_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT row_id FROM tx WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'surplus_rows:transaction.order_product', 'surplus_rows',
    (SELECT count(*) - count(DISTINCT order_id || product_id) FROM tx)
  UNION ALL SELECT 'duplicate_count:return.order_id', 'duplicate_count',
    (SELECT count(*) FROM (SELECT order_id FROM rt WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_count:precipitation.key', 'duplicate_count',
    (SELECT count(*) FROM (SELECT 1 FROM pr WHERE o IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
      AND h IS NOT NULL AND mi IS NOT NULL GROUP BY o, y, m, d, h, mi HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate_count:temperature.key', 'duplicate_count',
    (SELECT count(*) FROM (SELECT 1 FROM te WHERE o IS NOT NULL AND y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
      AND h IS NOT NULL AND mi IS NOT NULL GROUP BY o, y, m, d, h, mi HAVING count(*) > 1))
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
