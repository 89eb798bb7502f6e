-- Same-day lines shipped on another day.
SELECT row_id, order_day, shipping_day, CAST(shipping_day - order_day AS INTEGER) AS days_late
FROM lines
WHERE shipping_mode = '即日配送' AND order_day IS NOT NULL AND shipping_day IS NOT NULL
  AND order_day <> shipping_day
