-- Current precipitation observations whose value exceeds the day's maximum.
SELECT observatory_no, year_now, month_now, day_now, hour_now, minute_now, value_now, max_value_the_day,
  value_now - max_value_the_day AS excess
FROM precipitation WHERE value_now > max_value_the_day
