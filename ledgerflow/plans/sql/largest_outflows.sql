-- Ten largest single outflows per account and statement month.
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
, o AS (
  SELECT f.account_id, f.period_start AS month, tx.file_id, tx.line_no, tx.amount
  FROM tx JOIN statement_files f USING (file_id) WHERE tx.amount < 0),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, month ORDER BY amount, file_id, line_no) AS rank FROM o)
SELECT account_id, month, CAST(rank AS INTEGER) AS rank, file_id, line_no, CAST(amount AS DECIMAL(20,2)) AS amount
FROM r WHERE rank <= 10
