-- Current lines left after deleting those ordered before 2023-01-01.
SELECT * FROM lines WHERE NOT coalesce(order_day < DATE '2023-01-01', false)
