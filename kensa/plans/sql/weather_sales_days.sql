-- Per prefecture and day: sales of the current lines beside the day's most rain and
-- highest temperature.
, sales AS (
  SELECT prefecture, order_day AS day, sum(sales) AS s, sum(quantity) AS q, count(DISTINCT order_id) AS o
  FROM lines WHERE prefecture IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
), rain AS (
  SELECT prefectures AS prefecture,
    TRY_CAST(printf('%04d-%02d-%02d', year_now, month_now, day_now) AS DATE) AS day, max(max_value_the_day) AS r
  FROM precipitation WHERE prefectures IS NOT NULL AND year_now IS NOT NULL AND month_now IS NOT NULL AND day_now IS NOT NULL
  GROUP BY ALL HAVING day IS NOT NULL
), heat AS (
  SELECT prefectures AS prefecture,
    TRY_CAST(printf('%04d-%02d-%02d', year_now, month_now, day_now) AS DATE) AS day, max(max_temperature_the_day) AS t
  FROM temperature WHERE prefectures IS NOT NULL AND year_now IS NOT NULL AND month_now IS NOT NULL AND day_now IS NOT NULL
  GROUP BY ALL HAVING day IS NOT NULL
), days AS (
  SELECT prefecture, day FROM sales UNION SELECT prefecture, day FROM rain UNION SELECT prefecture, day FROM heat
)
SELECT prefecture, day, CAST(coalesce(s, 0) AS DECIMAL(38,0)) AS total_sales,
  CAST(coalesce(q, 0) AS DECIMAL(38,0)) AS total_quantity, coalesce(o, 0) AS orders,
  r AS max_precipitation, t AS max_temperature
FROM days LEFT JOIN sales USING (prefecture, day) LEFT JOIN rain USING (prefecture, day) LEFT JOIN heat USING (prefecture, day)
