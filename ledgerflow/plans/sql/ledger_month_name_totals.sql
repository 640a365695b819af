-- Ledger rows and amount sums by month name and raw direction.
WITH l AS (SELECT DISTINCT * FROM statement_lines
  WHERE coalesce(replace(lower(lancamento), ' ', '') NOT IN ('saldododia', 'saldo', 'saldoanterior'), true)),
k AS (SELECT *,
  CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DOUBLE) END AS amount,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS d
  FROM l),
ok AS (SELECT * FROM k WHERE (valor IS NULL OR amount IS NOT NULL) AND (data IS NULL OR d IS NOT NULL))
SELECT (['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'])[month(d)] AS mes_referencia,
  tipo_lancamento, CAST(count(*) AS BIGINT) AS n_rows, sum(amount) AS total
FROM ok GROUP BY ALL
