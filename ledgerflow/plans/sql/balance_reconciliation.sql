-- Opening balance plus transactions against closing balance, per statement.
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
, per_file AS (
  SELECT file_id,
    arg_min(amount, line_no) FILTER (WHERE compact = 'saldoanterior') AS opening,
    arg_min(amount, line_no) FILTER (WHERE compact = 'saldo') AS closing,
    coalesce(sum(amount) FILTER (WHERE NOT is_balance), 0) AS tx_sum,
    count(*) FILTER (WHERE NOT is_balance AND amount IS NULL) AS n_unparsed
  FROM p GROUP BY file_id)
SELECT file_id,
  CAST(opening AS DECIMAL(20,2)) AS opening,
  CAST(tx_sum AS DECIMAL(20,2)) AS tx_sum,
  CAST(closing AS DECIMAL(20,2)) AS closing,
  CAST(closing - opening - tx_sum AS DECIMAL(20,2)) AS difference,
  CAST(n_unparsed AS BIGINT) AS n_unparsed,
  coalesce(closing - opening - tx_sum = 0 AND n_unparsed = 0, false) AS reconciled
FROM per_file
