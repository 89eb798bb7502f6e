-- Per raw column (file_modified_at excluded): rows, NULLs, distinct values, lengths.
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(DISTINCT value) AS distinct_values, min(length(value)) AS min_length, max(length(value)) AS max_length
FROM transaction_data, LATERAL (VALUES ('row_id', row_id), ('order_id', order_id), ('order_day', order_day), ('shipping_day', shipping_day), ('shipping_mode', shipping_mode), ('customer_id', customer_id), ('customer_name', customer_name), ('customer_type', customer_type), ('municipality', municipality), ('prefecture', prefecture), ('country', country), ('area', area), ('product_id', product_id), ('category', category), ('sub_category', sub_category), ('product_name', product_name), ('sales', sales), ('quantity', quantity), ('discount_rate', discount_rate), ('profit', profit), ('file_name', file_name)) v(column_name, value)
GROUP BY column_name
