-- Inflow and outflow totals per account and statement month.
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
SELECT f.account_id, f.period_start AS month,
  CAST(count(*) AS BIGINT) AS n_transactions,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS n_unparsed,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS inflow_total,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20,2)) AS outflow_total
FROM tx JOIN statement_files f USING (file_id)
GROUP BY f.account_id, f.period_start
