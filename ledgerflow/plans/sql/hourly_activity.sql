-- Transactions by hour printed in the details and by direction.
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
, h AS (
  SELECT CAST(substr(detalhes, 7, 2) AS INTEGER) AS hour,
    CASE WHEN amount > 0 THEN 'in' WHEN amount < 0 THEN 'out' END AS direction, amount
  FROM tx WHERE regexp_matches(detalhes, '^[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}'))
SELECT hour, direction, CAST(count(*) AS BIGINT) AS n_transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM h WHERE direction IS NOT NULL GROUP BY ALL
