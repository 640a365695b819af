-- Lines the silver (direction) and ledger (label) balance filters disagree on.
WITH l AS (SELECT DISTINCT file_id, line_no, lancamento, tipo_lancamento FROM statement_lines),
f AS (SELECT *,
  coalesce(NOT regexp_full_match(tipo_lancamento, ' *'), false) AS in_silver,
  coalesce(replace(lower(lancamento), ' ', '') NOT IN ('saldododia', 'saldo', 'saldoanterior'), true) AS in_ledger
  FROM l)
SELECT * FROM f WHERE in_silver <> in_ledger
