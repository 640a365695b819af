-- Bronze keys shared by deliveries of different exports, and the export that stays.
WITH k AS (SELECT *, strftime(CAST(delivered_at AS DATE), '%d-%m-%Y') || '/' || regexp_extract(landing_path, '([^/]*)$', 1) AS object_key
  FROM file_deliveries)
SELECT object_key, CAST(count(DISTINCT file_id) AS BIGINT) AS n_exports,
  arg_max(file_id, (delivered_at, delivery_id)) AS kept_file_id
FROM k GROUP BY object_key HAVING count(DISTINCT file_id) >= 2
