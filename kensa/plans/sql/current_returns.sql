-- Current return marks: one row per order_id from the latest file that holds
-- exactly one distinct row for it.
SELECT order_id, return_flag
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fdate DESC, file_modified_at DESC, file_name DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, fdate, file_modified_at, file_name) AS versions
    FROM (
      SELECT DISTINCT order_id, return_flag, file_name, file_modified_at,
        try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS fdate
      FROM return_marks WHERE order_id IS NOT NULL
    ) d
  ) v WHERE versions = 1
) r WHERE rn = 1
