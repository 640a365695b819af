-- Distinct lines whose compacted label is not a balance label; null labels kept.
SELECT DISTINCT file_id, line_no, lancamento FROM statement_lines
WHERE coalesce(replace(lower(lancamento), ' ', '') NOT IN ('saldododia', 'saldo', 'saldoanterior'), true)
