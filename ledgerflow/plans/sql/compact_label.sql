-- Label lower-cased with every U+0020 removed.
SELECT DISTINCT file_id, line_no, replace(lower(lancamento), ' ', '') AS label FROM statement_lines
