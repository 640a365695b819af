-- Months missing strictly between an account's first and last statement month.
WITH m AS (SELECT DISTINCT account_id, CAST(date_trunc('month', period_start) AS DATE) AS month FROM statement_files),
s AS (SELECT account_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY account_id),
c AS (SELECT account_id, CAST(unnest(generate_series(lo + INTERVAL 1 MONTH, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS missing_month
  FROM s WHERE lo + INTERVAL 1 MONTH < hi)
SELECT c.account_id, c.missing_month FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.account_id = c.account_id AND m.month = c.missing_month)
