-- Customer master replaced by the feed, birthday typed.
SELECT customer_id, customer_name, gender,
  CASE WHEN regexp_full_match(birthday, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(birthday, '%Y/%m/%d') AS DATE) END AS birthday,
  marital_status, blood_type, prefecture, carrier, curry_style, post_code, address
FROM customer_master
