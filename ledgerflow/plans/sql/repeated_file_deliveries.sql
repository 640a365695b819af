-- Exports delivered more than once, with first and last delivery and bronze days.
SELECT file_id, CAST(count(*) AS BIGINT) AS n_deliveries, min(delivered_at) AS first_delivered_at,
  max(delivered_at) AS last_delivered_at, CAST(count(DISTINCT CAST(delivered_at AS DATE)) AS BIGINT) AS n_days
FROM file_deliveries WHERE file_id IS NOT NULL GROUP BY file_id HAVING count(*) >= 2
