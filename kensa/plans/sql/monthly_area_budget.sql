-- Budget per area and label with the month's days and the daily budget.
SELECT area, year_month, budget, days_in_month,
  CAST(budget AS DOUBLE) / days_in_month AS daily_budget
FROM (
  SELECT area, year_month, sum(budget) AS budget,
    CASE WHEN regexp_full_match(year_month, '[0-9]{4}年[0-9]{1,2}月') THEN
      day(last_day(try_strptime(regexp_extract(year_month, '^([0-9]{4})年', 1) || '-' ||
                                regexp_extract(year_month, '年([0-9]{1,2})月', 1) || '-1', '%Y-%m-%d'))) END AS days_in_month
  FROM budgets GROUP BY area, year_month
) t
