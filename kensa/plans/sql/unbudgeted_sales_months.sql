-- Area-months with lines but no budget under the unpadded label.
, t AS (
  SELECT area, strftime(order_day, '%Y') || '年' || CAST(month(order_day) AS VARCHAR) || '月' AS year_month,
    strftime(order_day, '%Y') || '年' || strftime(order_day, '%m') || '月' AS padded,
    count(*) AS lines, sum(sales) AS total_sales
  FROM lines WHERE order_day IS NOT NULL AND area IS NOT NULL GROUP BY ALL
)
SELECT area, year_month, lines, total_sales,
  CASE WHEN EXISTS (SELECT 1 FROM budgets b WHERE b.area = t.area AND b.year_month = t.padded)
       THEN 'padded_label' ELSE 'absent' END AS reason
FROM t
WHERE NOT EXISTS (SELECT 1 FROM budgets b WHERE b.area = t.area AND b.year_month = t.year_month)
