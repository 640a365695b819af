-- Bronze object key of each delivery: delivery date, then the file name.
SELECT delivery_id, regexp_extract(landing_path, '([^/]*)$', 1) AS file_name,
  strftime(CAST(delivered_at AS DATE), '%d-%m-%Y') || '/' || regexp_extract(landing_path, '([^/]*)$', 1) AS object_key
FROM file_deliveries
