-- Every distinct line typed with no filter; comma-only amount rule.
WITH l AS (SELECT DISTINCT * FROM statement_lines)
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS data,
  lower(lancamento) AS lancamento,
  lower(tipo_lancamento) AS tipo_lancamento,
  CASE WHEN regexp_full_match(trim(replace(valor, ',', '.'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(trim(replace(valor, ',', '.'), ' ') AS DECIMAL(10,2)) END AS valor
FROM l
