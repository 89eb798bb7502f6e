-- Customer rows whose address is not municipality followed by town.
SELECT c.customer_id, c.post_code, c.address, p.municipality || p.town AS expected,
  CASE WHEN p.post_code IS NULL THEN 'no_post_code'
       WHEN c.address IS NULL OR p.municipality || p.town IS NULL THEN 'null_value'
       ELSE 'differs' END AS reason
FROM customer_master c LEFT JOIN post_code_data p ON c.post_code = p.post_code
WHERE NOT coalesce(c.address = p.municipality || p.town, false)
