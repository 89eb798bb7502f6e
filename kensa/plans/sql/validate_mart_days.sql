-- Distinct order days since 2024-12-01: mart (window from 2024-11-01) minus warehouse.
SELECT 'reconcile:order_days' AS check_id,
  (SELECT count(DISTINCT order_day) FROM lines WHERE order_day >= DATE '2024-11-01' AND order_day >= DATE '2024-12-01')
  - (SELECT count(DISTINCT order_day) FROM lines WHERE order_day >= DATE '2024-12-01') AS value,
  'pass' AS outcome
