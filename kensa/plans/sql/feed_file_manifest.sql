-- Landed files of the four file feeds selected by keywords.
SELECT file_name, regexp_extract(file_name, '^(.*)_[0-9]{8}[.]csv$', 1) AS feed,
  CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS DATE) AS file_date,
  max(file_modified_at) AS modified_at, count(*) AS row_count
FROM (SELECT file_name, file_modified_at FROM transaction_data UNION ALL
      SELECT file_name, file_modified_at FROM return_marks UNION ALL
      SELECT file_name, file_modified_at FROM precipitation_obs UNION ALL
      SELECT file_name, file_modified_at FROM temperature_obs) f
WHERE contains(file_name, 'TRANSACTION') OR contains(file_name, 'RETURNS') OR contains(file_name, 'METEOROLOGY')
GROUP BY file_name
