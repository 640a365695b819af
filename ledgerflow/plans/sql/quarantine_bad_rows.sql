-- Kept (non-balance) lines the ledger cannot load, one row per reason.
WITH l AS (SELECT DISTINCT * FROM statement_lines
  WHERE coalesce(replace(lower(lancamento), ' ', '') NOT IN ('saldododia', 'saldo', 'saldoanterior'), true)),
k AS (SELECT *, trim(replace(replace(valor, '.', ''), ',', '.'), ' ') AS _a FROM l)
SELECT file_id, line_no, 'amount' AS reason, valor, data FROM k
WHERE valor IS NOT NULL AND NOT coalesce(regexp_full_match(_a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND TRY_CAST(_a AS DOUBLE) IS NOT NULL, false)
UNION ALL
SELECT file_id, line_no, 'date' AS reason, valor, data FROM k
WHERE data IS NOT NULL AND NOT coalesce(regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(data, '%d/%m/%Y') IS NOT NULL, false)
