-- Account-months with several exports and the number of different line contents among them.
WITH l AS (SELECT DISTINCT file_id, line_no, data, lancamento, detalhes, n_documento, valor, tipo_lancamento FROM statement_lines),
content AS (
  SELECT file_id, list(row(data, lancamento, detalhes, n_documento, valor, tipo_lancamento)
    ORDER BY data NULLS FIRST, lancamento NULLS FIRST, detalhes NULLS FIRST, n_documento NULLS FIRST,
             valor NULLS FIRST, tipo_lancamento NULLS FIRST) AS lines
  FROM l GROUP BY file_id),
e AS (SELECT f.account_id, f.period_start AS month, coalesce(c.lines, []) AS lines
  FROM statement_files f LEFT JOIN content c USING (file_id))
SELECT account_id, month, CAST(count(*) AS BIGINT) AS n_exports,
  CAST(count(DISTINCT lines) AS BIGINT) AS n_versions, count(DISTINCT lines) = 1 AS identical
FROM e GROUP BY account_id, month HAVING count(*) >= 2
