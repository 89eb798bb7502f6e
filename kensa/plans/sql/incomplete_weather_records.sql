-- Record groups whose value is present without its quality code or a date part.
, groups AS (
  SELECT 'precipitation' AS feed, observatory_no, year_now, month_now, day_now, hour_now, minute_now, g.*
  FROM precipitation, LATERAL (VALUES
    ('top1', top1_value_until_the_day_before IS NOT NULL, quality_top1_value_until_the_day_before IS NULL,
      year_top1_value_until_the_day_before IS NULL, month_top1_value_until_the_day_before IS NULL, day_top1_value_until_the_day_before IS NULL),
    ('monthtop1', monthtop1_value_until_the_day_before IS NOT NULL, quality_monthtop1_value_until_the_day_before IS NULL,
      year_monthtop1_value_until_the_day_before IS NULL, month_monthtop1_value_until_the_day_before IS NULL, day_monthtop1_value_until_the_day_before IS NULL)
  ) g(record_group, present, q, y, m, d)
  UNION ALL
  SELECT 'temperature', observatory_no, year_now, month_now, day_now, hour_now, minute_now, g.*
  FROM temperature, LATERAL (VALUES
    ('this_year', max_temperature_this_year IS NOT NULL, quality_max_temperature_this_year IS NULL,
      year_max_temperature_this_year IS NULL, month_max_temperature_this_year IS NULL, day_max_temperature_this_year IS NULL),
    ('top1', top1_temperature_until_the_day_before IS NOT NULL, quality_top1_temperature_until_the_day_before IS NULL,
      year_top1_temperature_until_the_day_before IS NULL, month_top1_temperature_until_the_day_before IS NULL, day_top1_temperature_until_the_day_before IS NULL),
    ('monthtop1', monthtop1_temperature_until_the_day_before IS NOT NULL, quality_monthtop1_temperature_until_the_day_before IS NULL,
      year_monthtop1_temperature_until_the_day_before IS NULL, month_monthtop1_temperature_until_the_day_before IS NULL, day_monthtop1_temperature_until_the_day_before IS NULL)
  ) g(record_group, present, q, y, m, d)
)
SELECT feed, observatory_no, year_now, month_now, day_now, hour_now, minute_now, record_group,
  list_filter(['quality', 'year', 'month', 'day'], lambda x, i: [q, y, m, d][i]) AS missing
FROM groups WHERE present AND (q OR y OR m OR d)
