-- Transactions whose direction contradicts the amount's sign.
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
, d AS (
  SELECT file_id, line_no, amount,
    translate(regexp_replace(lower(trim(regexp_replace(tipo_lancamento, '[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'), ' ')), '\p{M}+', '', 'g'),
              'áàâãäéèêëíìîïóòôõöúùûüç', 'aaaaaeeeeiiiiooooouuuuc') AS direction
  FROM tx)
SELECT file_id, line_no, direction, CAST(amount AS DECIMAL(20,2)) AS amount FROM d
WHERE (direction = 'entrada' AND amount < 0) OR (direction = 'saida' AND amount > 0)
