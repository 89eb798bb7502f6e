-- Budget values that are NULL or a placeholder text, per column.
SELECT column_name,
  count(*) FILTER (WHERE value IS NULL OR value IN ('未定', '-', 'NA', '')) AS missing,
  count(*) FILTER (WHERE value IN ('未定', '-', 'NA', '')) AS sentinel_hits
FROM budget_master, LATERAL (VALUES ('product_category', product_category), ('area', area), ('year_month', year_month), ('budget', budget)) v(column_name, value)
GROUP BY column_name
