-- Each end-of-day balance against opening plus the transactions above it.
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
, opening AS (
  SELECT file_id, arg_min(amount, line_no) AS opening FROM p WHERE compact = 'saldoanterior' GROUP BY file_id),
runs AS (
  SELECT file_id, line_no, compact, amount,
    sum(CASE WHEN NOT is_balance THEN coalesce(amount, 0) ELSE 0 END) OVER w AS run_amount,
    sum(CASE WHEN NOT is_balance AND amount IS NULL THEN 1 ELSE 0 END) OVER w AS run_unparsed
  FROM p WINDOW w AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.file_id, r.line_no,
  CAST(r.amount AS DECIMAL(20,2)) AS reported,
  CAST(CASE WHEN o.file_id IS NOT NULL AND r.run_unparsed = 0 THEN o.opening + r.run_amount END AS DECIMAL(20,2)) AS expected,
  CAST(r.amount AS DECIMAL(20,2)) = CAST(CASE WHEN o.file_id IS NOT NULL AND r.run_unparsed = 0 THEN o.opening + r.run_amount END AS DECIMAL(20,2)) AS matches
FROM runs r LEFT JOIN opening o USING (file_id)
WHERE r.compact = 'saldododia'
