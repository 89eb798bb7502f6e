-- Monthly area mart: sums, orders, budget over categories, graded rate.
, m AS (
  SELECT strftime(order_day, '%Y') || '年' || CAST(month(order_day) AS VARCHAR) || '月' AS year_month, area,
    sum(sales) AS total_sales, sum(profit) AS total_profit, count(DISTINCT order_id) AS total_orders_cnt
  FROM lines WHERE order_day IS NOT NULL GROUP BY ALL
), b AS (SELECT area, year_month, sum(budget) AS budget FROM budgets GROUP BY ALL)
SELECT m.year_month, m.area, total_sales, total_profit, total_orders_cnt, b.budget,
  CASE WHEN b.budget <> 0 THEN CAST(total_profit AS DOUBLE) / CAST(b.budget AS DOUBLE) END AS achievement_rate,
  CASE WHEN b.budget IS NULL OR b.budget = 0 OR total_profit IS NULL THEN 'S'
       WHEN total_profit / b.budget <= 0.6 THEN 'C'
       WHEN total_profit / b.budget <= 1 THEN 'B'
       WHEN total_profit / b.budget <= 1.2 THEN 'A' ELSE 'S' END AS grade
FROM m LEFT JOIN b ON m.area = b.area AND m.year_month = b.year_month
