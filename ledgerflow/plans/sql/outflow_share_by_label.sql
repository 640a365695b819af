-- Each normalised label's share of an account's yearly outflow.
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
  SELECT f.account_id, CAST(year(f.period_start) AS INTEGER) AS year,
    lower(nfc_normalize(trim(regexp_replace(lancamento, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '))) AS label,
    -amount AS outflow
  FROM tx JOIN statement_files f USING (file_id) WHERE amount < 0),
g AS (SELECT account_id, year, label, sum(outflow) AS outflow FROM o GROUP BY ALL)
SELECT account_id, year, label, CAST(outflow AS DECIMAL(20,2)) AS outflow,
  CAST(outflow AS DOUBLE) / CAST(sum(outflow) OVER (PARTITION BY account_id, year) AS DOUBLE) AS share
FROM g
