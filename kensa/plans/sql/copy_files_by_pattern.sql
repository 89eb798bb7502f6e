-- Rows per landed file whose name matches '^RETURNS_2024' or '_2024123[01][.]csv$'.
SELECT file_name, count(*) AS rows
FROM (SELECT file_name FROM transaction_data UNION ALL SELECT file_name FROM return_marks UNION ALL
      SELECT file_name FROM precipitation_obs UNION ALL SELECT file_name FROM temperature_obs) f
WHERE regexp_matches(file_name, '^RETURNS_2024') OR regexp_matches(file_name, '_2024123[01][.]csv$')
GROUP BY file_name
