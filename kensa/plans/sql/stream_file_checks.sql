-- Defect counts per transaction file.
SELECT file_name, count(*) AS rows_total,
  count(*) FILTER (WHERE row_id IS NULL) AS missing_row_id,
  count(*) FILTER (WHERE row_id IS NOT NULL AND NOT regexp_full_match(row_id, '-?[0-9]+')) AS bad_row_id,
  count(*) FILTER (WHERE order_day IS NOT NULL AND d IS NULL) AS bad_order_day,
  count(*) FILTER (WHERE shipping_mode IS NOT NULL AND shipping_mode NOT IN ('通常配送', 'セカンド クラス', 'ファースト クラス', '即日配送')) AS bad_shipping_mode,
  count(*) FILTER (WHERE sales IS NOT NULL AND NOT regexp_full_match(sales, '-?[0-9]+')) AS bad_sales,
  count(*) FILTER (WHERE d IS NOT NULL AND fd - d > 30) AS late_rows
FROM (SELECT *,
        CASE WHEN regexp_full_match(order_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(order_day, '%Y/%m/%d') AS DATE) END AS d,
        CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS DATE) AS fd
      FROM transaction_data) t
GROUP BY file_name
