-- Per category, area and month: profit against the category's own budget.
, t AS (
  SELECT category, area, strftime(order_day, '%Y') || '年' || CAST(month(order_day) AS VARCHAR) || '月' AS year_month,
    sum(sales) AS total_sales, sum(profit) AS total_profit
  FROM lines WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT t.*, b.budget,
  CASE WHEN b.budget <> 0 THEN CAST(total_profit AS DOUBLE) / CAST(b.budget AS DOUBLE) END AS achievement_rate,
  CASE WHEN b.budget IS NULL OR b.budget = 0 OR total_profit IS NULL THEN 'S'
       WHEN total_profit / b.budget <= 0.6 THEN 'C'
       WHEN total_profit / b.budget <= 1 THEN 'B'
       WHEN total_profit / b.budget <= 1.2 THEN 'A' ELSE 'S' END AS grade
FROM t LEFT JOIN budgets b ON t.category = b.product_category AND t.area = b.area AND t.year_month = b.year_month
