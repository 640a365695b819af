-- Statement deliveries whose file was modified more than 30 days before landing.
SELECT d.delivery_id, d.file_id, f.period_start,
  CAST(floor(date_diff('microsecond', d.modified_at, d.delivered_at) / 86400000000) AS INTEGER) AS age_days
FROM file_deliveries d LEFT JOIN statement_files f USING (file_id)
WHERE d.file_id IS NOT NULL AND date_diff('microsecond', d.modified_at, d.delivered_at) > 30 * 86400000000
