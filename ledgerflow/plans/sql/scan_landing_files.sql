-- Files directly in the landing folder after every delivery, latest delivery per path.
WITH d AS (SELECT * FROM file_deliveries
  WHERE starts_with(landing_path, 'landing/') AND NOT contains(substr(landing_path, 9), '/')),
r AS (SELECT *, row_number() OVER (PARTITION BY landing_path ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM d)
SELECT landing_path, regexp_extract(landing_path, '([^/]*)$', 1) AS file_name, delivery_id, file_id FROM r WHERE rn = 1
