-- Current budgets: keys without NULL parts whose rows agree, budget parsed
-- as integer text.
SELECT product_category, area, year_month,
  CASE WHEN regexp_full_match(max(budget), '-?[0-9]+') THEN TRY_CAST(max(budget) AS DECIMAL(38,0)) END AS budget
FROM (SELECT DISTINCT product_category, area, year_month, budget FROM budget_master
      WHERE product_category IS NOT NULL AND area IS NOT NULL AND year_month IS NOT NULL) d
GROUP BY product_category, area, year_month
HAVING count(*) = 1
