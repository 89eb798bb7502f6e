-- The 24 checks of the customer feed, all on the rows of the left join to post codes.
WITH joined AS (
  SELECT c.*, p.municipality || p.town AS expected
  FROM customer_master c LEFT JOIN post_code_data p ON c.post_code = p.post_code
), cells AS (
  SELECT x.col, x.val, x.ok FROM joined, LATERAL (VALUES
    ('customer_id', customer_id, length(customer_id) <= 20),
    ('customer_name', customer_name, length(customer_name) <= 20),
    ('gender', gender, length(gender) <= 1 AND gender IN ('男', '女', 'F', 'M')),
    ('birthday', birthday, regexp_full_match(birthday, '[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}')
       AND try_strptime(regexp_replace(birthday, '[-.]', '/', 'g'), '%Y/%m/%d') IS NOT NULL),
    ('marital_status', marital_status, length(marital_status) <= 2 AND marital_status IN ('既婚', '未婚')),
    ('blood_type', blood_type, length(blood_type) <= 3 AND blood_type IN ('AB型', 'A型', 'B型', 'O型')),
    ('prefecture', prefecture, length(prefecture) <= 10),
    ('carrier', carrier, length(carrier) <= 100),
    ('curry_style', curry_style, length(curry_style) <= 100),
    ('post_code', post_code, regexp_full_match(post_code, '[0-9]{7}')),
    ('address', address, length(address) <= 500)
  ) x(col, val, ok)
), results AS (
  SELECT 'duplicate_count:customer_id' AS check_id, 'duplicate_count' AS metric,
    (SELECT count(*) FROM (SELECT customer_id FROM joined WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS value
  UNION ALL SELECT 'missing_count:' || col, 'missing_count', count(*) FILTER (WHERE val IS NULL) FROM cells GROUP BY col
  UNION ALL SELECT 'invalid_count:' || col, 'invalid_count', count(*) FILTER (WHERE val IS NOT NULL AND NOT coalesce(ok, false)) FROM cells GROUP BY col
  UNION ALL SELECT 'mismatch_count:address', 'mismatch_count',
    count(*) FILTER (WHERE NOT coalesce(address = expected, false)) FROM joined
)
SELECT check_id, metric, value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM results
