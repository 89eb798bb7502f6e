-- Current temperature observations: per station and time, the row of the latest file
-- that holds exactly one distinct row for it; rows with a bad key part left out.
SELECT
  CASE WHEN regexp_full_match(observatory_no, '-?[0-9]+') THEN TRY_CAST(observatory_no AS BIGINT) END AS observatory_no,
  prefectures,
  place,
  CASE WHEN regexp_full_match(international_price, '-?[0-9]+') THEN TRY_CAST(international_price AS BIGINT) END AS international_price,
  CASE WHEN regexp_full_match(year_now, '-?[0-9]+') THEN TRY_CAST(year_now AS INTEGER) END AS year_now,
  CASE WHEN regexp_full_match(month_now, '-?[0-9]+') THEN TRY_CAST(month_now AS INTEGER) END AS month_now,
  CASE WHEN regexp_full_match(day_now, '-?[0-9]+') THEN TRY_CAST(day_now AS INTEGER) END AS day_now,
  CASE WHEN regexp_full_match(hour_now, '-?[0-9]+') THEN TRY_CAST(hour_now AS INTEGER) END AS hour_now,
  CASE WHEN regexp_full_match(minute_now, '-?[0-9]+') THEN TRY_CAST(minute_now AS INTEGER) END AS minute_now,
  CASE WHEN regexp_full_match(max_temperature_the_day, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(max_temperature_the_day AS DECIMAL(38,1)) END AS max_temperature_the_day,
  CASE WHEN regexp_full_match(quality_max_temperature_the_day, '-?[0-9]+') THEN TRY_CAST(quality_max_temperature_the_day AS INTEGER) END AS quality_max_temperature_the_day,
  CASE WHEN regexp_full_match(hour_max_temperature_the_day_start, '-?[0-9]+') THEN TRY_CAST(hour_max_temperature_the_day_start AS INTEGER) END AS hour_max_temperature_the_day_start,
  CASE WHEN regexp_full_match(minute_max_temperature_the_day_start, '-?[0-9]+') THEN TRY_CAST(minute_max_temperature_the_day_start AS INTEGER) END AS minute_max_temperature_the_day_start,
  CASE WHEN regexp_full_match(quality_max_temperature_the_day_start, '-?[0-9]+') THEN TRY_CAST(quality_max_temperature_the_day_start AS INTEGER) END AS quality_max_temperature_the_day_start,
  CASE WHEN regexp_full_match(deviation_temperature_common_year, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(deviation_temperature_common_year AS DECIMAL(38,1)) END AS deviation_temperature_common_year,
  CASE WHEN regexp_full_match(deviation_temperature_the_day_before, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(deviation_temperature_the_day_before AS DECIMAL(38,1)) END AS deviation_temperature_the_day_before,
  CASE WHEN regexp_full_match(month_the_tenday_period, '-?[0-9]+') THEN TRY_CAST(month_the_tenday_period AS INTEGER) END AS month_the_tenday_period,
  CASE WHEN regexp_full_match(tenday_the_tenday_period, '-?[0-9]+') THEN TRY_CAST(tenday_the_tenday_period AS INTEGER) END AS tenday_the_tenday_period,
  CASE WHEN regexp_full_match(extreme_value_update, '-?[0-9]+') THEN TRY_CAST(extreme_value_update AS INTEGER) END AS extreme_value_update,
  CASE WHEN regexp_full_match(extreme_value_less_ten_years_update, '-?[0-9]+') THEN TRY_CAST(extreme_value_less_ten_years_update AS INTEGER) END AS extreme_value_less_ten_years_update,
  CASE WHEN regexp_full_match(highest_this_year, '-?[0-9]+') THEN TRY_CAST(highest_this_year AS INTEGER) END AS highest_this_year,
  CASE WHEN regexp_full_match(max_temperature_this_year, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(max_temperature_this_year AS DECIMAL(38,1)) END AS max_temperature_this_year,
  CASE WHEN regexp_full_match(quality_max_temperature_this_year, '-?[0-9]+') THEN TRY_CAST(quality_max_temperature_this_year AS INTEGER) END AS quality_max_temperature_this_year,
  CASE WHEN regexp_full_match(year_max_temperature_this_year, '-?[0-9]+') THEN TRY_CAST(year_max_temperature_this_year AS INTEGER) END AS year_max_temperature_this_year,
  CASE WHEN regexp_full_match(month_max_temperature_this_year, '-?[0-9]+') THEN TRY_CAST(month_max_temperature_this_year AS INTEGER) END AS month_max_temperature_this_year,
  CASE WHEN regexp_full_match(day_max_temperature_this_year, '-?[0-9]+') THEN TRY_CAST(day_max_temperature_this_year AS INTEGER) END AS day_max_temperature_this_year,
  CASE WHEN regexp_full_match(top1_temperature_until_the_day_before, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(top1_temperature_until_the_day_before AS DECIMAL(38,1)) END AS top1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(quality_top1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(quality_top1_temperature_until_the_day_before AS INTEGER) END AS quality_top1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(year_top1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(year_top1_temperature_until_the_day_before AS INTEGER) END AS year_top1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(month_top1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(month_top1_temperature_until_the_day_before AS INTEGER) END AS month_top1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(day_top1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(day_top1_temperature_until_the_day_before AS INTEGER) END AS day_top1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(monthtop1_temperature_until_the_day_before, '-?[0-9]{1,37}[.][0-9]') THEN TRY_CAST(monthtop1_temperature_until_the_day_before AS DECIMAL(38,1)) END AS monthtop1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(quality_monthtop1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(quality_monthtop1_temperature_until_the_day_before AS INTEGER) END AS quality_monthtop1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(year_monthtop1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(year_monthtop1_temperature_until_the_day_before AS INTEGER) END AS year_monthtop1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(month_monthtop1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(month_monthtop1_temperature_until_the_day_before AS INTEGER) END AS month_monthtop1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(day_monthtop1_temperature_until_the_day_before, '-?[0-9]+') THEN TRY_CAST(day_monthtop1_temperature_until_the_day_before AS INTEGER) END AS day_monthtop1_temperature_until_the_day_before,
  CASE WHEN regexp_full_match(year_statistics_start, '-?[0-9]+') THEN TRY_CAST(year_statistics_start AS INTEGER) END AS year_statistics_start
FROM (
  SELECT *, row_number() OVER (PARTITION BY k_observatory_no, k_year_now, k_month_now, k_day_now, k_hour_now, k_minute_now ORDER BY fdate DESC, file_modified_at DESC, file_name DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY k_observatory_no, k_year_now, k_month_now, k_day_now, k_hour_now, k_minute_now, fdate, file_modified_at, file_name) AS versions
    FROM (
      SELECT DISTINCT TRY_CAST(observatory_no AS BIGINT) AS k_observatory_no, TRY_CAST(year_now AS INTEGER) AS k_year_now, TRY_CAST(month_now AS INTEGER) AS k_month_now, TRY_CAST(day_now AS INTEGER) AS k_day_now, TRY_CAST(hour_now AS INTEGER) AS k_hour_now, TRY_CAST(minute_now AS INTEGER) AS k_minute_now,
        try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS fdate,
        file_modified_at, file_name, observatory_no, prefectures, place, international_price, year_now, month_now, day_now, hour_now, minute_now, max_temperature_the_day, quality_max_temperature_the_day, hour_max_temperature_the_day_start, minute_max_temperature_the_day_start, quality_max_temperature_the_day_start, deviation_temperature_common_year, deviation_temperature_the_day_before, month_the_tenday_period, tenday_the_tenday_period, extreme_value_update, extreme_value_less_ten_years_update, highest_this_year, max_temperature_this_year, quality_max_temperature_this_year, year_max_temperature_this_year, month_max_temperature_this_year, day_max_temperature_this_year, top1_temperature_until_the_day_before, quality_top1_temperature_until_the_day_before, year_top1_temperature_until_the_day_before, month_top1_temperature_until_the_day_before, day_top1_temperature_until_the_day_before, monthtop1_temperature_until_the_day_before, quality_monthtop1_temperature_until_the_day_before, year_monthtop1_temperature_until_the_day_before, month_monthtop1_temperature_until_the_day_before, day_monthtop1_temperature_until_the_day_before, year_statistics_start
      FROM temperature_obs
      WHERE regexp_full_match(observatory_no, '-?[0-9]+') AND TRY_CAST(observatory_no AS BIGINT) IS NOT NULL AND regexp_full_match(year_now, '-?[0-9]+') AND TRY_CAST(year_now AS INTEGER) IS NOT NULL AND regexp_full_match(month_now, '-?[0-9]+') AND TRY_CAST(month_now AS INTEGER) IS NOT NULL AND regexp_full_match(day_now, '-?[0-9]+') AND TRY_CAST(day_now AS INTEGER) IS NOT NULL AND regexp_full_match(hour_now, '-?[0-9]+') AND TRY_CAST(hour_now AS INTEGER) IS NOT NULL AND regexp_full_match(minute_now, '-?[0-9]+') AND TRY_CAST(minute_now AS INTEGER) IS NOT NULL
    ) d
  ) v WHERE versions = 1
) r WHERE rn = 1
