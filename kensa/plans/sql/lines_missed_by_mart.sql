-- Raw lines that arrived more than 30 days after their order day.
SELECT area, strftime(d, '%Y') || '年' || CAST(month(d) AS VARCHAR) || '月' AS year_month,
  count(*) AS late_lines, coalesce(sum(s), 0) AS late_sales, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (
  SELECT area, d, s, CAST(fd - d AS INTEGER) AS delay FROM (
    SELECT area,
      CASE WHEN regexp_full_match(order_day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(order_day, '%Y/%m/%d') AS DATE) END AS d,
      CASE WHEN regexp_full_match(sales, '-?[0-9]+') THEN TRY_CAST(sales AS DECIMAL(38,0)) END AS s,
      CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS DATE) AS fd
    FROM transaction_data) t
  WHERE d IS NOT NULL AND fd - d > 30
) x
GROUP BY ALL
