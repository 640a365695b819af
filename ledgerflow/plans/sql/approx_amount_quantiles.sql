-- Exact count and exact quantiles of transaction amounts per normalised label (the job approximates them).
WITH l AS (SELECT DISTINCT * FROM statement_lines),
t AS (SELECT *, trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS _a FROM l
  WHERE NOT coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false)),
p AS (SELECT lower(nfc_normalize(trim(regexp_replace(lancamento, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' '))) AS label,
  CASE WHEN regexp_full_match(_a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(_a AS DECIMAL(20,2)) END AS amount FROM t)
SELECT label, CAST(count(*) AS BIGINT) AS n,
  CAST(quantile_disc(amount, 0.25) AS DECIMAL(20,2)) AS p25,
  CAST(quantile_disc(amount, 0.5) AS DECIMAL(20,2)) AS p50,
  CAST(quantile_disc(amount, 0.75) AS DECIMAL(20,2)) AS p75,
  CAST(quantile_disc(amount, 0.99) AS DECIMAL(20,2)) AS p99
FROM p WHERE amount IS NOT NULL AND label IS NOT NULL GROUP BY label
