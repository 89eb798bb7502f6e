-- Line attributes that differ from a master value (both sides present).
, cust AS (
  SELECT DISTINCT c.customer_id, a.attribute, a.master_value
  FROM customer_master c LEFT JOIN post_code_data p ON c.post_code = p.post_code,
  LATERAL (VALUES ('customer_name', c.customer_name), ('municipality', p.municipality), ('prefecture', p.prefecture)) a(attribute, master_value)
  WHERE a.master_value IS NOT NULL
), prod AS (
  SELECT DISTINCT product_id, a.attribute, a.master_value
  FROM product_master,
  LATERAL (VALUES ('category', category), ('sub_category', sub_category), ('product_name', product_name)) a(attribute, master_value)
  WHERE a.master_value IS NOT NULL
), lc AS (
  SELECT row_id, customer_id, a.attribute, a.line_value FROM lines,
  LATERAL (VALUES ('customer_name', customer_name), ('municipality', municipality), ('prefecture', prefecture)) a(attribute, line_value)
  WHERE a.line_value IS NOT NULL
), lp AS (
  SELECT row_id, product_id, a.attribute, a.line_value FROM lines,
  LATERAL (VALUES ('category', category), ('sub_category', sub_category), ('product_name', product_name)) a(attribute, line_value)
  WHERE a.line_value IS NOT NULL
)
SELECT lc.row_id, lc.attribute, lc.line_value, cust.master_value
FROM lc JOIN cust ON lc.customer_id = cust.customer_id AND lc.attribute = cust.attribute
WHERE lc.line_value <> cust.master_value
UNION ALL
SELECT lp.row_id, lp.attribute, lp.line_value, prod.master_value
FROM lp JOIN prod ON lp.product_id = prod.product_id AND lp.attribute = prod.attribute
WHERE lp.line_value <> prod.master_value
