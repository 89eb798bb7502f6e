-- The checks of the temperature feed.
WITH obs AS (SELECT * FROM temperature_obs),
cells AS (
  SELECT x.col, x.val, x.ok FROM obs, LATERAL (VALUES
    ('observatory_no', observatory_no, regexp_full_match(observatory_no, '[-+]?[0-9]+') AND length(observatory_no) <= 10),
    ('prefectures', prefectures, length(prefectures) <= 50),
    ('place', place, length(place) <= 50),
    ('international_price', international_price, regexp_full_match(international_price, '[-+]?[0-9]+') AND length(international_price) <= 10),
    ('year_now', year_now, regexp_full_match(year_now, '[-+]?[0-9]+') AND length(year_now) <= 4),
    ('month_now', month_now, regexp_full_match(month_now, '[-+]?[0-9]+') AND length(month_now) <= 2),
    ('day_now', day_now, regexp_full_match(day_now, '[-+]?[0-9]+') AND length(day_now) <= 2),
    ('hour_now', hour_now, regexp_full_match(hour_now, '[-+]?[0-9]+') AND length(hour_now) <= 2),
    ('minute_now', minute_now, regexp_full_match(minute_now, '[-+]?[0-9]+') AND length(minute_now) <= 2),
    ('max_temperature_the_day', max_temperature_the_day, regexp_full_match(max_temperature_the_day, '-?[0-9]{1,37}[.][0-9]')),
    ('quality_max_temperature_the_day', quality_max_temperature_the_day, regexp_full_match(quality_max_temperature_the_day, '[-+]?[0-9]+') AND length(quality_max_temperature_the_day) <= 1),
    ('hour_max_temperature_the_day_start', hour_max_temperature_the_day_start, regexp_full_match(hour_max_temperature_the_day_start, '[-+]?[0-9]+') AND length(hour_max_temperature_the_day_start) <= 2),
    ('minute_max_temperature_the_day_start', minute_max_temperature_the_day_start, regexp_full_match(minute_max_temperature_the_day_start, '[-+]?[0-9]+') AND length(minute_max_temperature_the_day_start) <= 2),
    ('quality_max_temperature_the_day_start', quality_max_temperature_the_day_start, regexp_full_match(quality_max_temperature_the_day_start, '[-+]?[0-9]+') AND length(quality_max_temperature_the_day_start) <= 1),
    ('deviation_temperature_common_year', deviation_temperature_common_year, regexp_full_match(deviation_temperature_common_year, '-?[0-9]{1,37}[.][0-9]')),
    ('deviation_temperature_the_day_before', deviation_temperature_the_day_before, regexp_full_match(deviation_temperature_the_day_before, '-?[0-9]{1,37}[.][0-9]')),
    ('month_the_tenday_period', month_the_tenday_period, regexp_full_match(month_the_tenday_period, '[-+]?[0-9]+') AND length(month_the_tenday_period) <= 2),
    ('tenday_the_tenday_period', tenday_the_tenday_period, regexp_full_match(tenday_the_tenday_period, '[-+]?[0-9]+') AND length(tenday_the_tenday_period) <= 1),
    ('extreme_value_update', extreme_value_update, regexp_full_match(extreme_value_update, '[-+]?[0-9]+') AND length(extreme_value_update) <= 2),
    ('extreme_value_less_ten_years_update', extreme_value_less_ten_years_update, regexp_full_match(extreme_value_less_ten_years_update, '[-+]?[0-9]+') AND length(extreme_value_less_ten_years_update) <= 2),
    ('highest_this_year', highest_this_year, regexp_full_match(highest_this_year, '[-+]?[0-9]+') AND length(highest_this_year) <= 1),
    ('max_temperature_this_year', max_temperature_this_year, regexp_full_match(max_temperature_this_year, '-?[0-9]{1,37}[.][0-9]')),
    ('quality_max_temperature_this_year', quality_max_temperature_this_year, regexp_full_match(quality_max_temperature_this_year, '[-+]?[0-9]+') AND length(quality_max_temperature_this_year) <= 1),
    ('year_max_temperature_this_year', year_max_temperature_this_year, regexp_full_match(year_max_temperature_this_year, '[-+]?[0-9]+') AND length(year_max_temperature_this_year) <= 4),
    ('month_max_temperature_this_year', month_max_temperature_this_year, regexp_full_match(month_max_temperature_this_year, '[-+]?[0-9]+') AND length(month_max_temperature_this_year) <= 2),
    ('day_max_temperature_this_year', day_max_temperature_this_year, regexp_full_match(day_max_temperature_this_year, '[-+]?[0-9]+') AND length(day_max_temperature_this_year) <= 2),
    ('top1_temperature_until_the_day_before', top1_temperature_until_the_day_before, regexp_full_match(top1_temperature_until_the_day_before, '-?[0-9]{1,37}[.][0-9]')),
    ('quality_top1_temperature_until_the_day_before', quality_top1_temperature_until_the_day_before, regexp_full_match(quality_top1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(quality_top1_temperature_until_the_day_before) <= 1),
    ('year_top1_temperature_until_the_day_before', year_top1_temperature_until_the_day_before, regexp_full_match(year_top1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(year_top1_temperature_until_the_day_before) <= 4),
    ('month_top1_temperature_until_the_day_before', month_top1_temperature_until_the_day_before, regexp_full_match(month_top1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(month_top1_temperature_until_the_day_before) <= 2),
    ('day_top1_temperature_until_the_day_before', day_top1_temperature_until_the_day_before, regexp_full_match(day_top1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(day_top1_temperature_until_the_day_before) <= 2),
    ('monthtop1_temperature_until_the_day_before', monthtop1_temperature_until_the_day_before, regexp_full_match(monthtop1_temperature_until_the_day_before, '-?[0-9]{1,37}[.][0-9]')),
    ('quality_monthtop1_temperature_until_the_day_before', quality_monthtop1_temperature_until_the_day_before, regexp_full_match(quality_monthtop1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(quality_monthtop1_temperature_until_the_day_before) <= 1),
    ('year_monthtop1_temperature_until_the_day_before', year_monthtop1_temperature_until_the_day_before, regexp_full_match(year_monthtop1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(year_monthtop1_temperature_until_the_day_before) <= 4),
    ('month_monthtop1_temperature_until_the_day_before', month_monthtop1_temperature_until_the_day_before, regexp_full_match(month_monthtop1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(month_monthtop1_temperature_until_the_day_before) <= 2),
    ('day_monthtop1_temperature_until_the_day_before', day_monthtop1_temperature_until_the_day_before, regexp_full_match(day_monthtop1_temperature_until_the_day_before, '[-+]?[0-9]+') AND length(day_monthtop1_temperature_until_the_day_before) <= 2),
    ('year_statistics_start', year_statistics_start, regexp_full_match(year_statistics_start, '[-+]?[0-9]+') AND length(year_statistics_start) <= 4)
  ) x(col, val, ok)
), results AS (
  SELECT 'duplicate_count:key' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT 1 FROM obs WHERE observatory_no IS NOT NULL AND year_now IS NOT NULL AND month_now IS NOT NULL AND day_now IS NOT NULL AND hour_now IS NOT NULL AND minute_now IS NOT NULL GROUP BY observatory_no, year_now, month_now, day_now, hour_now, minute_now HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:' || col, 'missing_count', count(*) FILTER (WHERE val IS NULL) FROM cells
    WHERE col IN ('observatory_no', 'prefectures', 'place', 'year_now', 'month_now', 'day_now', 'hour_now', 'minute_now', 'year_statistics_start') GROUP BY col
  UNION ALL SELECT 'invalid_count:' || col, 'invalid_count', count(*) FILTER (WHERE val IS NOT NULL AND NOT coalesce(ok, false)) FROM cells GROUP BY col
  UNION ALL SELECT 'failed_rows:required_together', 'failed_rows', count(*) FILTER (WHERE (max_temperature_this_year IS NOT NULL AND (quality_max_temperature_this_year IS NULL OR year_max_temperature_this_year IS NULL OR month_max_temperature_this_year IS NULL OR day_max_temperature_this_year IS NULL)) OR (top1_temperature_until_the_day_before IS NOT NULL AND (quality_top1_temperature_until_the_day_before IS NULL OR year_top1_temperature_until_the_day_before IS NULL OR month_top1_temperature_until_the_day_before IS NULL OR day_top1_temperature_until_the_day_before IS NULL)) OR (monthtop1_temperature_until_the_day_before IS NOT NULL AND (quality_monthtop1_temperature_until_the_day_before IS NULL OR year_monthtop1_temperature_until_the_day_before IS NULL OR month_monthtop1_temperature_until_the_day_before IS NULL OR day_monthtop1_temperature_until_the_day_before IS NULL))) FROM obs
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
