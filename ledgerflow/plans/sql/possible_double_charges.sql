-- Transactions in one statement identical except for the document number.
WITH l AS (SELECT DISTINCT * FROM statement_lines),
tx AS (SELECT * FROM l WHERE NOT coalesce(starts_with(replace(lower(lancamento), ' ', ''), 'saldo'), false))
SELECT file_id, data, lancamento, detalhes, valor, tipo_lancamento,
  CAST(count(*) AS BIGINT) AS n_copies, CAST(min(line_no) AS INTEGER) AS first_line
FROM tx GROUP BY ALL HAVING count(*) >= 2
