-- Five counterparties with the largest total outflow per account.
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
, c AS (
  SELECT account_id, amount,
    nullif(trim(regexp_replace(regexp_replace(detalhes, '^[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2} ', ''),
                               '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS cp
  FROM tx WHERE amount < 0),
g AS (
  SELECT account_id, upper(nfc_normalize(cp)) AS counterparty, sum(-amount) AS outflow, count(*) AS n
  FROM c WHERE cp IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY outflow DESC, counterparty COLLATE "binary" ASC) AS rank FROM g)
SELECT account_id, CAST(rank AS INTEGER) AS rank, counterparty, CAST(outflow AS DECIMAL(20,2)) AS outflow, CAST(n AS BIGINT) AS n_transactions
FROM r WHERE rank <= 5
