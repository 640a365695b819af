-- Monthly outflow per account beside the previous calendar month's.
WITH l AS (SELECT DISTINCT * FROM statement_lines),
t AS (
  SELECT *, trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS _a,
    replace(lower(lancamento), ' ', '') AS compact,
    coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false) AS is_balance
  FROM l),
p AS (
  SELECT *, CASE WHEN regexp_full_match(_a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(_a AS DECIMAL(20,2)) END AS amount
  FROM t),
tx AS (SELECT * FROM p WHERE NOT is_balance)
, m AS (
  SELECT f.account_id, f.period_start AS month, coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS outflow
  FROM tx JOIN statement_files f USING (file_id) GROUP BY ALL)
SELECT m.account_id, m.month, CAST(m.outflow AS DECIMAL(20,2)) AS outflow,
  CAST(p.outflow AS DECIMAL(20,2)) AS previous, CAST(m.outflow - p.outflow AS DECIMAL(20,2)) AS change
FROM m LEFT JOIN m p ON p.account_id = m.account_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
