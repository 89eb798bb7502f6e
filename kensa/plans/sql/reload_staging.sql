-- Staging after loading the TRANSACTION_DATA files dated 2024-12-30.
SELECT * EXCLUDE (file_modified_at) FROM typed
WHERE contains(file_name, 'TRANSACTION_DATA')
  AND try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') = TIMESTAMP '2024-12-30'
