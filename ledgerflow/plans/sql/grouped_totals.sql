-- Silver row count and exact amount sum per (label, direction).
WITH l AS (SELECT DISTINCT * FROM statement_lines),
s AS (
  SELECT
    CASE WHEN regexp_full_match(trim(replace(replace(valor, '.', ''), ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS DECIMAL(10,2)) END AS valor,
    lower(lancamento) AS lancamento,
    lower(tipo_lancamento) AS "tipoLancamento"
  FROM l WHERE tipo_lancamento IS NOT NULL AND NOT regexp_full_match(tipo_lancamento, ' *'))
SELECT lancamento, "tipoLancamento", CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(valor) AS DECIMAL(20,2)) AS total
FROM s GROUP BY ALL
